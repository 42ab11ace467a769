-- Clean product rows, with all rows of a repeated pack.
SELECT
    upper(trim(market_cd, ' ')) AS market_code,
    prd_pack_id::VARCHAR AS prd_pack_id,
    trim(product_name, ' ') AS product_name,
    trim(strength, ' ') AS strength,
    brand_id::VARCHAR AS brand_id,
    upper(trim(brand_name, ' ')) AS brand_name,
    upper(trim(prod_mnf, ' ')) AS prod_mnf
FROM product_master
WHERE prd_pack_id IS NOT NULL
