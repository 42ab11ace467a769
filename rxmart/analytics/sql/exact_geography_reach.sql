-- The exact figures that the estimates of active prescribers are held against.
-- uses: conform_sales, prescriber_routes
SELECT
    geo_level, geo_code,
    count(DISTINCT territory_code) AS territory_count,
    count(DISTINCT prescriber_id) AS prescribers
FROM (
    SELECT
        *,
        unnest(['TERR', 'DIST', 'REGN', 'NATION']) AS geo_level,
        unnest([territory_code, district_code, region_code, nation_code]) AS geo_code
    FROM prescriber_routes
    WHERE prescriber_id IN (SELECT prescriber_id FROM conform_sales WHERE t_rx_unit > 0)
)
WHERE geo_code IS NOT NULL
GROUP BY ALL
