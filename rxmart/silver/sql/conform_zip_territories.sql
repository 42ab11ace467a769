-- Distinct clean pairs of ZIP code and territory.
SELECT DISTINCT
    lpad(zip_code::VARCHAR, 5, '0') AS zip_code,
    upper(trim(territory_id, ' ')) AS territory_code
FROM zip_to_terr
WHERE zip_code IS NOT NULL AND territory_id IS NOT NULL
