-- Valid hierarchy nodes with clean codes.
SELECT
    upper(trim(geo_code, ' ')) AS geo_code,
    geo_level,
    trim(geo_name, ' ') AS geo_name,
    CASE WHEN parent_id <> '-' THEN upper(trim(parent_id, ' ')) END AS parent_geo_code
FROM geo_hierarchy
WHERE geo_code IS NOT NULL AND geo_level IN ('TERR', 'DIST', 'REGN', 'NATION')
