-- Clean profiles, with all rows of a repeated id.
SELECT
    upper(trim(prescriber_id, ' ')) AS prescriber_id,
    array_to_string([upper(w[1]) || w[2:] for w in first_words], ' ') AS first_name,
    array_to_string([upper(w[1]) || w[2:] for w in last_words], ' ') AS last_name,
    array_to_string([upper(w[1]) || w[2:] for w in preferred_words], ' ') AS preferred_name,
    upper(trim(person_specialty, ' ')) AS specialty
FROM (
    SELECT
        *,
        string_split(lower(trim(first_name, ' ')), ' ') AS first_words,
        string_split(lower(trim(last_name, ' ')), ' ') AS last_words,
        string_split(lower(trim(preffered_name, ' ')), ' ') AS preferred_words
    FROM prescribers
    WHERE prescriber_id IS NOT NULL
)
