-- Control totals of the nine reports.
-- uses: report_market_share, report_brand_trend, report_specialty_sales
-- uses: report_top_districts, top_prescribers_by_city
SELECT report_name, audience, row_count, unit::BIGINT AS trx_unit, dollar::DOUBLE AS trx_dollar
FROM (
    SELECT 'report_market_share', 'ALL', count(*),
        sum(product_trx_unit), sum(product_trx_dollar::DECIMAL(28, 4))
    FROM market_share
    UNION ALL
    SELECT 'report_market_share', 'QUILLMERE_LABS', count(*),
        sum(product_trx_unit), sum(product_trx_dollar::DECIMAL(28, 4))
    FROM report_market_share
    UNION ALL
    SELECT 'report_brand_trend', 'ALL', count(*),
        sum(trx_unit), sum(trx_dollar::DECIMAL(28, 4))
    FROM brand_quarter_trend
    UNION ALL
    SELECT 'report_brand_trend', 'QUILLMERE_LABS', count(*),
        sum(trx_unit), sum(trx_dollar::DECIMAL(28, 4))
    FROM report_brand_trend
    UNION ALL
    SELECT 'report_specialty_sales', 'ALL', count(*),
        sum(total_trx_unit), sum(total_trx_dollar::DECIMAL(28, 4))
    FROM sales_by_specialty
    UNION ALL
    SELECT 'report_specialty_sales', 'QUILLMERE_LABS', count(*),
        sum(total_trx_unit), sum(total_trx_dollar::DECIMAL(28, 4))
    FROM report_specialty_sales
    UNION ALL
    SELECT 'report_top_districts', 'ALL', count(*),
        sum(total_trx_unit), sum(total_trx_dollar::DECIMAL(28, 4))
    FROM top_districts
    UNION ALL
    SELECT 'report_top_districts', 'QUILLMERE_LABS', count(*),
        sum(total_trx_unit), sum(total_trx_dollar::DECIMAL(28, 4))
    FROM report_top_districts
    UNION ALL
    SELECT 'report_top_prescribers', 'ALL', count(*),
        sum(total_trx_unit), sum(total_trx_dollar::DECIMAL(28, 4))
    FROM top_prescribers_by_city
) totals (report_name, audience, row_count, unit, dollar)
