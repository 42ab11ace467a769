-- For a benchmark whose items have five words or more.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts)
), shingles AS (
    SELECT DISTINCT is_item, id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w
    ) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY is_item, id ORDER BY place)
    QUALIFY place + 4 <= n
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles
    WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
