-- Totals and prescribers on every level of the hierarchy.
-- uses: pack_sales, prescriber_routes
SELECT
    CASE grouping(nation_code, region_code, district_code, territory_code)
        WHEN 0 THEN 'TERR' WHEN 1 THEN 'DIST' WHEN 3 THEN 'REGN' WHEN 7 THEN 'NATION' ELSE 'ALL'
    END AS geo_level,
    nation_code, region_code, district_code, territory_code,
    count(DISTINCT prescriber_id) AS prescriber_count,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    sum(exact_dollar)::DOUBLE AS trx_dollar
FROM pack_sales
JOIN prescriber_routes USING (prescriber_id)
GROUP BY ROLLUP (nation_code, region_code, district_code, territory_code)
HAVING count(*) > 0
