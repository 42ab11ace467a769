-- All sales divided among the territories.
-- uses: conform_sales, conform_addresses, conform_zip_territories
WITH portions AS (
    SELECT
        territory_code,
        coalesce(sharers, 1) AS ways,
        count(DISTINCT prescriber_id) AS prescribers,
        sum(coalesce(t_rx_unit, 0))::DOUBLE AS unit,
        sum(coalesce(t_rx_dollar::VARCHAR::DECIMAL(28, 4), 0))::DOUBLE AS dollar
    FROM conform_sales
    LEFT JOIN conform_addresses USING (prescriber_id)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY zip_code) AS sharers FROM conform_zip_territories
    ) USING (zip_code)
    GROUP BY ALL
)
SELECT
    territory_code,
    sum(prescribers)::BIGINT AS prescriber_count,
    sum(unit / ways ORDER BY unit / ways) AS trx_unit,
    sum(dollar / ways ORDER BY dollar / ways) AS trx_dollar
FROM portions
GROUP BY ALL
