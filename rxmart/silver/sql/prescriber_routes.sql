-- Every route from a prescriber to a resolved territory.
-- uses: conform_addresses, conform_zip_territories, resolve_geography
SELECT a.prescriber_id, g.*
FROM conform_addresses a
JOIN conform_zip_territories z ON z.zip_code = a.zip_code
JOIN resolve_geography g ON g.territory_code = z.territory_code
