-- Profiles by name.
-- uses: conform_prescribers
SELECT * FROM conform_prescribers
ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, prescriber_id
