-- Rows, nulls and sum per column of the gold tables.
-- uses: market_share, brand_quarter_trend, sales_by_specialty, top_districts
-- uses: top_prescribers_by_city
SELECT
    table_name,
    column_name,
    figures.rows AS row_count,
    figures.rows - figures.filled AS null_count,
    CASE WHEN figures.type <> 'VARCHAR' THEN figures.total::DOUBLE END AS value_sum
FROM (
    SELECT 'g_market_share' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(TRY_CAST(COLUMNS(*) AS DECIMAL(28, 4)))} AS "\0"
        FROM market_share
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'g_brand_sales_trend_qtr' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(TRY_CAST(COLUMNS(*) AS DECIMAL(28, 4)))} AS "\0"
        FROM brand_quarter_trend
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'g_product_sales_by_specialty' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(TRY_CAST(COLUMNS(*) AS DECIMAL(28, 4)))} AS "\0"
        FROM sales_by_specialty
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'g_top_10_districts_by_sales' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(TRY_CAST(COLUMNS(*) AS DECIMAL(28, 4)))} AS "\0"
        FROM top_districts
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'g_top5_physicians_by_city' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(TRY_CAST(COLUMNS(*) AS DECIMAL(28, 4)))} AS "\0"
        FROM top_prescribers_by_city
    ) UNPIVOT (figures FOR column_name IN (*))
)
