-- Each district row with its chains of parents.
-- uses: conform_geography
SELECT
    r.parent_geo_code AS nation_code, d.parent_geo_code AS region_code, d.geo_code AS district_code,
    d.geo_name AS district_name, r.geo_name AS region_name, n.geo_name AS nation_name
FROM conform_geography d
LEFT JOIN conform_geography r ON r.geo_level = 'REGN' AND r.geo_code = d.parent_geo_code
LEFT JOIN conform_geography n ON n.geo_level = 'NATION' AND n.geo_code = r.parent_geo_code
WHERE d.geo_level = 'DIST'
