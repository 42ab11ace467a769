-- The columns in which a key's clean rows disagree, with the surviving value.
-- uses: conform_markets, conform_prescribers, conform_addresses, conform_products
WITH cells AS (
    SELECT 'market_definition' AS source_table, market_code AS key_value, column_name, value
    FROM cleaned_markets
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE market_code)))
    UNION ALL
    SELECT 'prescribers' AS source_table, prescriber_id AS key_value, column_name, value
    FROM cleaned_prescribers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE prescriber_id)))
    UNION ALL
    SELECT 'prescriber_addresses' AS source_table, prescriber_id AS key_value, column_name, value
    FROM cleaned_addresses
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE prescriber_id)))
    UNION ALL
    SELECT 'product_master' AS source_table, prd_pack_id AS key_value, column_name, value
    FROM cleaned_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE prd_pack_id)))
), kept AS (
    SELECT 'market_definition' AS source_table, market_code AS key_value, column_name, value
    FROM conform_markets
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE market_code)))
    UNION ALL
    SELECT 'prescribers' AS source_table, prescriber_id AS key_value, column_name, value
    FROM conform_prescribers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE prescriber_id)))
    UNION ALL
    SELECT 'prescriber_addresses' AS source_table, prescriber_id AS key_value, column_name, value
    FROM conform_addresses
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE prescriber_id)))
    UNION ALL
    SELECT 'product_master' AS source_table, prd_pack_id AS key_value, column_name, value
    FROM conform_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE prd_pack_id)))
)
SELECT
    source_table, key_value, column_name,
    count(DISTINCT [cells.value]) AS value_count,
    count(*) AS row_count,
    kept.value AS kept_value
FROM cells
JOIN kept USING (source_table, key_value, column_name)
GROUP BY ALL
HAVING value_count > 1
