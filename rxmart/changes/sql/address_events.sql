-- The feed's addresses, with no time, and the usable changes.
-- uses: conform_addresses
SELECT *, false AS is_delete FROM conform_addresses
UNION BY NAME
SELECT
    upper(trim(person_code, ' ')) AS prescriber_id,
    trim(address_1, ' ') AS address_1,
    trim(address_2, ' ') AS address_2,
    array_to_string([upper(w[1]) || w[2:] for w in string_split(lower(trim(city, ' ')), ' ')], ' ')
        AS city,
    upper(trim(state, ' ')) AS state,
    lpad(trim(zip_code, ' '), 5, '0') AS zip_code,
    is_delete, changed_at, change_id
FROM address_changes
WHERE person_code IS NOT NULL AND (is_delete OR zip_code IS NOT NULL)
