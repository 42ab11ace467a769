-- The default manufacturer's share of each market, per territory and overall.
-- uses: pack_sales, conform_addresses, conform_zip_territories
WITH units AS (
    SELECT
        prescriber_id, market_code,
        coalesce(t_rx_unit, 0) AS unit,
        if(prod_mnf = 'QUILLMERE_LABS', unit, 0) AS own
    FROM pack_sales
), overall AS (
    SELECT market_code, 100 * sum(own) / nullif(sum(unit), 0) AS overall_share_pct
    FROM units
    GROUP BY ALL
)
SELECT
    territory_code, market_code,
    sum(own)::BIGINT AS own_unit,
    sum(unit)::BIGINT AS market_unit,
    100 * sum(own) / nullif(sum(unit), 0) AS share_pct,
    overall_share_pct
FROM units
JOIN overall USING (market_code)
JOIN conform_addresses USING (prescriber_id)
JOIN conform_zip_territories USING (zip_code)
GROUP BY ALL
