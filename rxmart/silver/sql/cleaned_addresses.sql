-- Clean addresses, with all addresses of a prescriber.
SELECT
    upper(trim(person_code, ' ')) AS prescriber_id,
    trim(address_1, ' ') AS address_1,
    trim(address_2, ' ') AS address_2,
    array_to_string([upper(w[1]) || w[2:] for w in string_split(lower(trim(city, ' ')), ' ')], ' ')
        AS city,
    upper(trim(state, ' ')) AS state,
    lpad(trim(zip_code, ' '), 5, '0') AS zip_code
FROM prescriber_addresses
WHERE person_code IS NOT NULL AND zip_code IS NOT NULL
