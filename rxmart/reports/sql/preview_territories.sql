-- The first twenty resolved territories by code.
-- uses: resolve_geography
SELECT * FROM resolve_geography
ORDER BY territory_code, nation_code NULLS FIRST, region_code NULLS FIRST,
    district_code NULLS FIRST, territory_name NULLS FIRST, district_name NULLS FIRST,
    region_name NULLS FIRST, nation_name NULLS FIRST
LIMIT 20
