-- Each feed's rows by what cleaning does with them.
SELECT source_table, outcome, count(*) AS row_count
FROM (
    SELECT 'geo_hierarchy', CASE
        WHEN geo_code IS NULL THEN 'null_key'
        WHEN geo_level IN ('TERR', 'DIST', 'REGN', 'NATION') THEN 'kept'
        ELSE 'bad_level' END
    FROM geo_hierarchy
    UNION ALL
    SELECT 'market_definition', CASE
        WHEN mkt_cd IS NULL THEN 'null_key'
        WHEN mkt_nm IS NULL THEN 'null_name'
        WHEN row_number() OVER (PARTITION BY upper(trim(mkt_cd, ' ')), mkt_nm IS NULL) > 1
            THEN 'duplicate'
        ELSE 'kept' END
    FROM market_definition
    UNION ALL
    SELECT 'prescribers', CASE
        WHEN prescriber_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY upper(trim(prescriber_id, ' '))) > 1 THEN 'duplicate'
        ELSE 'kept' END
    FROM prescribers
    UNION ALL
    SELECT 'prescriber_addresses', CASE
        WHEN person_code IS NULL THEN 'null_key'
        WHEN zip_code IS NULL THEN 'null_zip'
        WHEN row_number() OVER (PARTITION BY upper(trim(person_code, ' ')), zip_code IS NULL) > 1
            THEN 'duplicate'
        ELSE 'kept' END
    FROM prescriber_addresses
    UNION ALL
    SELECT 'zip_to_terr', CASE
        WHEN zip_code IS NULL OR territory_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY lpad(zip_code::VARCHAR, 5, '0'), upper(trim(territory_id, ' '))
        ) > 1 THEN 'duplicate'
        ELSE 'kept' END
    FROM zip_to_terr
    UNION ALL
    SELECT 'product_master', CASE
        WHEN prd_pack_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY prd_pack_id) > 1 THEN 'duplicate'
        ELSE 'kept' END
    FROM product_master
    UNION ALL
    SELECT 'rx_sales', if(psbr_id IS NULL OR prod_id IS NULL, 'null_key', 'kept') FROM rx_sales
) outcomes (source_table, outcome)
GROUP BY ALL
