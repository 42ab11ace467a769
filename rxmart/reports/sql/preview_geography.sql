-- The first ten clean hierarchy nodes by level.
-- uses: conform_geography
SELECT * FROM conform_geography
ORDER BY geo_level, geo_code, geo_name NULLS FIRST, parent_geo_code NULLS FIRST
LIMIT 10
