-- Every city's top prescribers.
-- uses: top_prescribers_by_city
SELECT * FROM top_prescribers_by_city
