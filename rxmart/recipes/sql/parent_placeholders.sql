-- Raw and clean parent codes.
SELECT
    parent_id AS raw_value,
    count(*) AS row_count,
    nullif(parent_id, '-') AS clean_value
FROM geo_hierarchy
GROUP BY parent_id
