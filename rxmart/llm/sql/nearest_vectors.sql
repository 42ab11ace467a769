WITH components AS (
    SELECT vec_id, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight,
        generate_subscripts(embedding, 1) AS dimension
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM components q JOIN components c USING (dimension)
    WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
    GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
