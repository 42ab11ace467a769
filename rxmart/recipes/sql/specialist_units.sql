-- Yearly units of the prescribers with a specialty.
-- uses: prescriber_units, conform_prescribers
SELECT * FROM prescriber_units
JOIN conform_prescribers USING (prescriber_id)
WHERE specialty IS NOT NULL
