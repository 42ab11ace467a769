-- The clean profiles.
-- uses: conform_prescribers
SELECT * FROM conform_prescribers
