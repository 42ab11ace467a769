-- Profiles with both names and a specialty.
-- uses: conform_prescribers
SELECT * FROM conform_prescribers
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND specialty IS NOT NULL
