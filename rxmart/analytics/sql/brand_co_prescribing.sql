-- Common writers and lift of every two brands.
-- uses: pack_sales
WITH written AS (
    SELECT prescriber_id, brand_name, count(*) OVER (PARTITION BY brand_name) AS writers
    FROM pack_sales
    WHERE brand_name IS NOT NULL
    GROUP BY prescriber_id, brand_name
    HAVING sum(t_rx_unit) > 0
)
SELECT
    *,
    both_count * (SELECT count(DISTINCT prescriber_id) FROM written) / (a_count * b_count) AS lift
FROM (
    SELECT
        a.brand_name AS brand_a, b.brand_name AS brand_b,
        count(*) AS both_count, a.writers AS a_count, b.writers AS b_count
    FROM written a
    JOIN written b ON a.prescriber_id = b.prescriber_id AND a.brand_name < b.brand_name
    GROUP BY ALL
)
