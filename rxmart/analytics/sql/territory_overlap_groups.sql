-- Territories that shared ZIP codes tie together, from all that each can reach.
-- uses: conform_zip_territories
WITH RECURSIVE links AS (
    SELECT a.territory_code AS near, b.territory_code AS far, zip_code
    FROM conform_zip_territories a
    JOIN conform_zip_territories b USING (zip_code)
), reach (territory_code, other) AS (
    SELECT near, far FROM links
    UNION
    SELECT territory_code, far FROM reach JOIN links ON near = other
)
SELECT
    territory_code,
    min(other) AS group_code,
    count(DISTINCT other) AS group_size,
    (SELECT count(DISTINCT zip_code) FROM links WHERE near = territory_code AND far <> near)
        AS shared_zip_count
FROM reach
GROUP BY territory_code
