-- Raw and clean specialties.
SELECT
    person_specialty AS raw_value,
    count(*) AS row_count,
    upper(trim(person_specialty, ' ')) AS clean_value
FROM prescribers
GROUP BY person_specialty
