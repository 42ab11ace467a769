-- Yearly TRx per pack and specialty.
-- uses: pack_sales, conform_prescribers
SELECT
    market_code, market_name, brand_name, prod_mnf, product_id, product_name, specialty,
    sum(t_rx_unit)::BIGINT AS total_trx_unit,
    sum(t_rx_vol)::BIGINT AS total_trx_vol,
    sum(exact_dollar)::DOUBLE AS total_trx_dollar
FROM pack_sales
JOIN conform_prescribers USING (prescriber_id)
WHERE specialty IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL
