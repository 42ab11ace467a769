-- Each header field with its position and its normalized name.
-- uses: file_headers
SELECT *, replace(regexp_replace(raw_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_') AS column_name
FROM (
    SELECT
        file_name,
        generate_subscripts(string_split(header, '|'), 1)::INTEGER AS column_no,
        unnest(string_split(header, '|')) AS raw_name
    FROM file_headers
)
