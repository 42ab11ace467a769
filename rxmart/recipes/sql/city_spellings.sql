-- Raw and clean city names.
SELECT
    city AS raw_value,
    count(*) AS row_count,
    array_to_string([upper(w[1]) || w[2:] for w in string_split(lower(trim(city, ' ')), ' ')], ' ')
        AS clean_value
FROM prescriber_addresses
GROUP BY city
