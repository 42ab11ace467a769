-- The hundred prescribers with the most units.
-- uses: prescriber_units
SELECT * FROM prescriber_units ORDER BY trx_unit DESC NULLS LAST, prescriber_id LIMIT 100
