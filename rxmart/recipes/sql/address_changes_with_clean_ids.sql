-- The address log under clean ids.
SELECT * EXCLUDE person_code, upper(trim(person_code, ' ')) AS prescriber_id FROM address_changes
