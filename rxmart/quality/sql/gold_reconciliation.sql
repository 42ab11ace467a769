-- The bridge from clean units to each gold table's units.
-- uses: market_share, brand_quarter_trend, sales_by_specialty, top_districts
-- uses: top_prescribers_by_city
WITH matched AS (
    SELECT t_rx_unit AS unit, brand_name, product_name, specialty, city, coalesce(routes, 0) routes
    FROM pack_sales
    LEFT JOIN conform_prescribers USING (prescriber_id)
    LEFT JOIN conform_addresses USING (prescriber_id)
    LEFT JOIN (
        SELECT prescriber_id, count(district_code) AS routes FROM prescriber_routes GROUP BY ALL
    ) USING (prescriber_id)
)
SELECT
    query_name,
    (SELECT coalesce(sum(unit), 0) FROM matched)::BIGINT AS silver_unit,
    coalesce(dropped, 0)::BIGINT AS dropped_unit,
    coalesce(extra, 0)::BIGINT AS extra_unit,
    coalesce(cut, 0)::BIGINT AS cut_unit,
    coalesce(gold, 0)::BIGINT AS gold_unit
FROM (
    SELECT 'market_share', 0, 0, 0, (SELECT sum(product_trx_unit) FROM market_share)
    UNION ALL
    SELECT 'brand_quarter_trend', sum(unit) FILTER (brand_name IS NULL), 0, 0,
        (SELECT sum(trx_unit) FROM brand_quarter_trend)
    FROM matched
    UNION ALL
    SELECT 'sales_by_specialty', sum(unit) FILTER (product_name IS NULL OR specialty IS NULL), 0, 0,
        (SELECT sum(total_trx_unit) FROM sales_by_specialty)
    FROM matched
    UNION ALL
    SELECT 'top_districts', sum(unit) FILTER (routes = 0),
        sum(unit * (routes - 1)) FILTER (routes > 1),
        (SELECT sum(total_trx_unit) FROM (FROM district_sales EXCEPT FROM top_districts)),
        (SELECT sum(total_trx_unit) FROM top_districts)
    FROM matched
    UNION ALL
    SELECT 'top_prescribers_by_city', sum(unit) FILTER (city IS NULL), 0,
        (SELECT sum(total_trx_unit) FROM city_ranking WHERE rank_in_city > 5),
        (SELECT sum(total_trx_unit) FROM top_prescribers_by_city)
    FROM matched
) bridge (query_name, dropped, extra, cut, gold)
