-- The rows of all five business tables, each with its key, its TRx and its whole content.
-- uses: market_share, brand_quarter_trend, sales_by_specialty, top_districts
-- uses: top_prescribers_by_city
SELECT
    'g_market_share' AS table_name, [product_id] AS key, product_trx_unit AS unit,
    product_trx_dollar AS dollar, t::VARCHAR AS content
FROM market_share t
UNION ALL
SELECT 'g_brand_sales_trend_qtr', [brand_name, quarter, prod_mnf], trx_unit, trx_dollar, t::VARCHAR
FROM brand_quarter_trend t
UNION ALL
SELECT 'g_product_sales_by_specialty', [product_id, specialty], total_trx_unit, total_trx_dollar,
    t::VARCHAR
FROM sales_by_specialty t
UNION ALL
SELECT 'g_top_10_districts_by_sales', [district_code, district_name, prod_mnf], total_trx_unit,
    total_trx_dollar, t::VARCHAR
FROM top_districts t
UNION ALL
SELECT 'g_top5_physicians_by_city', [prescriber_id], total_trx_unit, total_trx_dollar, t::VARCHAR
FROM top_prescribers_by_city t
