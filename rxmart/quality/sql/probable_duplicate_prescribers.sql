-- Namesakes in a ZIP code. Edits are counted in code points, which levenshtein() doesn't do.
-- uses: conform_prescribers, conform_addresses
WITH people AS (
    SELECT * FROM conform_prescribers
    JOIN conform_addresses USING (prescriber_id)
    WHERE first_name <> '' AND last_name <> ''
), pairs AS (
    SELECT a.prescriber_id AS id_a, b.prescriber_id AS id_b, zip_code, a.last_name x, b.last_name y
    FROM people a
    JOIN people b USING (zip_code, first_name)
    WHERE a.prescriber_id < b.prescriber_id
)
SELECT id_a AS prescriber_id_a, id_b AS prescriber_id_b, zip_code, (x <> y)::INTEGER edit_distance
FROM pairs
WHERE list_bool_or([
    x[:i - 1] = y[:i - 1] AND (x[i + 1:] IN (y[i:], y[i + 1:]) OR x[i:] = y[i + 1:])
    for i in range(1, length(x) + 2)
])
