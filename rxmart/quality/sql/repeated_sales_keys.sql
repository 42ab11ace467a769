-- Pairs of prescriber and pack with several raw rows.
WITH keyed AS (
    SELECT
        upper(trim(psbr_id, ' ')) AS prescriber_id,
        prod_id::VARCHAR AS product_id,
        coalesce(list_sum([*COLUMNS('_trx_unit$')]), 0) AS unit,
        COLUMNS('^month_')
    FROM rx_sales
    WHERE psbr_id IS NOT NULL AND prod_id IS NOT NULL
)
SELECT
    prescriber_id, product_id,
    sum(copies)::BIGINT AS row_count,
    count(*) AS version_count,
    sum(unit * copies)::BIGINT AS trx_unit,
    sum(unit * (copies - 1))::BIGINT AS copied_trx_unit
FROM (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL)
GROUP BY ALL
HAVING row_count > 1
