-- Each ZIP code's units, once per route.
-- uses: conform_sales, conform_addresses, conform_zip_territories, resolve_geography
SELECT zip_code, territory_code, district_code, trx_unit
FROM (
    SELECT zip_code, sum(t_rx_unit)::BIGINT AS trx_unit
    FROM conform_sales
    JOIN conform_addresses USING (prescriber_id)
    GROUP BY ALL
)
JOIN conform_zip_territories USING (zip_code)
JOIN resolve_geography USING (territory_code)
