-- Yearly TRx per district and manufacturer, counting a sale once per route.
-- uses: pack_sales, prescriber_routes
SELECT
    district_code, district_name, prod_mnf,
    sum(t_rx_unit)::BIGINT AS total_trx_unit,
    sum(t_rx_vol)::BIGINT AS total_trx_vol,
    sum(exact_dollar)::DOUBLE AS total_trx_dollar
FROM pack_sales
JOIN prescriber_routes USING (prescriber_id)
WHERE district_code IS NOT NULL
GROUP BY ALL
