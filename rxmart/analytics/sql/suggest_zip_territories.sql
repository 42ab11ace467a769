-- Unmapped ZIP codes with sales, and the main territory of their postal area.
-- uses: conform_sales, conform_addresses, conform_zip_territories
WITH unmapped AS (
    SELECT zip_code, count(DISTINCT prescriber_id) prescriber_count, sum(t_rx_unit)::BIGINT trx_unit
    FROM conform_sales
    JOIN conform_addresses USING (prescriber_id)
    WHERE zip_code NOT IN (SELECT zip_code FROM conform_zip_territories)
    GROUP BY ALL
), presence AS (
    SELECT zip_code[:3] AS area, territory_code, count(*) AS zips
    FROM conform_zip_territories
    GROUP BY ALL
)
SELECT unmapped.*, territory_code AS suggested_territory, zips AS nearby_zip_count
FROM unmapped
LEFT JOIN presence ON area = zip_code[:3]
QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY zips DESC, territory_code) = 1
