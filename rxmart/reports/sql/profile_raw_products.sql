-- Row and null counts per column of the raw product table.
SELECT
    unnest(range(1, 8))::INTEGER AS column_no,
    unnest([
        'market_cd', 'prd_pack_id', 'product_name', 'strength', 'brand_id', 'brand_name', 'prod_mnf'
    ]) AS column_name,
    unnest(['string', 'bigint', 'string', 'string', 'bigint', 'string', 'string']) AS data_type,
    row_count,
    row_count - unnest([*COLUMNS(* EXCLUDE row_count)]) AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_master)
