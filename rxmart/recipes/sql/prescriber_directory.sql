-- Profiles with their addresses.
-- uses: conform_prescribers, conform_addresses
SELECT * FROM conform_prescribers LEFT JOIN conform_addresses USING (prescriber_id)
