-- One profile per prescriber.
-- uses: cleaned_prescribers
SELECT * FROM cleaned_prescribers
QUALIFY row_number() OVER (
    PARTITION BY prescriber_id
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, preferred_name NULLS LAST,
        specialty NULLS LAST
) = 1
