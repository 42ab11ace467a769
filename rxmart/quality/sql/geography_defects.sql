-- Each hierarchy node's defects, with their numbers of rows.
-- uses: conform_geography, conform_zip_territories
WITH nodes AS (
    SELECT *, list_position(['TERR', 'DIST', 'REGN', 'NATION'], geo_level) AS height
    FROM conform_geography
), judged AS (
    SELECT
        geo_level,
        geo_code,
        CASE WHEN count(*) OVER (PARTITION BY geo_level, geo_code) > 1 THEN 'repeated' END AS own,
        CASE
            WHEN height = 4 THEN NULL
            WHEN parent_geo_code IS NULL THEN 'no_parent'
            WHEN parent_geo_code NOT IN (SELECT geo_code FROM nodes) THEN 'unknown_parent'
            WHEN NOT EXISTS (
                FROM nodes p WHERE p.geo_code = n.parent_geo_code AND p.height = n.height + 1
            ) THEN 'wrong_level'
        END AS upward,
        CASE
            WHEN height = 1 AND geo_code NOT IN (SELECT territory_code FROM conform_zip_territories)
                THEN 'no_zip'
            WHEN height > 1 AND NOT EXISTS (
                FROM nodes c WHERE c.parent_geo_code = n.geo_code AND c.height = n.height - 1
            ) THEN 'childless'
        END AS downward
    FROM nodes n
)
SELECT geo_level, geo_code, defect, count(*) AS row_count
FROM (SELECT *, unnest([own, upward, downward]) AS defect FROM judged)
WHERE defect IS NOT NULL
GROUP BY ALL
