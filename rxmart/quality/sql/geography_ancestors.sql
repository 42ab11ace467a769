-- Every ancestor of every raw node, by walking all paths that repeat no node.
WITH RECURSIVE links AS (
    SELECT DISTINCT upper(trim(geo_code, ' ')) AS code, upper(trim(parent_id, ' ')) AS parent
    FROM geo_hierarchy
    WHERE geo_code IS NOT NULL AND parent_id <> '-'
), paths (geo_code, path) AS (
    SELECT code, [parent] FROM links
    UNION ALL
    SELECT geo_code, list_append(path, parent)
    FROM paths
    JOIN links ON code = path[-1]
    WHERE NOT list_contains(path, parent)
)
SELECT geo_code, path[-1] AS ancestor_code, min(len(path))::INTEGER AS distance
FROM paths
GROUP BY ALL
