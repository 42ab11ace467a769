-- Rows, nulls and text length per column of the silver tables.
-- uses: resolve_geography, conform_prescribers, conform_addresses, conform_zip_territories
-- uses: conform_products, conform_sales
SELECT
    table_name,
    column_name,
    figures.rows AS row_count,
    figures.rows - figures.filled AS null_count,
    CASE WHEN figures.type = 'VARCHAR' THEN coalesce(figures.total, 0)::BIGINT END AS char_count
FROM (
    SELECT 'sl_geo_hierarchy' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_geography
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_geo_hierarchy_resolved' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM resolve_geography
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_market_definition' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_markets
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_prescriber' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_prescribers
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_prescriber_address' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_addresses
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_zip_to_terr' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_zip_territories
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_product_master' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_products
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'sl_sales' AS table_name, * FROM (
        SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'total': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
        FROM conform_sales
    ) UNPIVOT (figures FOR column_name IN (*))
)
