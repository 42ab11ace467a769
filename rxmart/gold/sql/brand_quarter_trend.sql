-- TRx per brand, quarter and manufacturer.
-- uses: pack_sales
SELECT
    brand_name, quarter, prod_mnf,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    sum(t_rx_vol)::BIGINT AS trx_vol,
    sum(exact_dollar)::DOUBLE AS trx_dollar
FROM pack_sales
WHERE brand_name IS NOT NULL
GROUP BY ALL
