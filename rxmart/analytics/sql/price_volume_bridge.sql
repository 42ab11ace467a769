-- Each brand's quarterly change in dollars, by its causes.
-- uses: pack_sales
WITH quarters AS (
    SELECT
        brand_name, product_id, quarter, (month_num + 2) // 3 AS number,
        coalesce(sum(t_rx_unit), 0) AS unit,
        coalesce(sum(exact_dollar), 0) AS dollar
    FROM pack_sales
    WHERE brand_name IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT
        n.brand_name, n.quarter,
        n.dollar - o.dollar AS change,
        CASE WHEN n.unit > 0 AND o.unit > 0 THEN o.dollar::DOUBLE * (n.unit - o.unit) / o.unit
        END::VARCHAR::DECIMAL(28, 4) AS volume
    FROM quarters n
    JOIN quarters o ON o.product_id = n.product_id AND o.number = n.number - 1
)
SELECT
    brand_name, quarter,
    sum(change)::DOUBLE AS dollar_change,
    coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
    coalesce(sum(change - volume), 0)::DOUBLE AS price_effect,
    coalesce(sum(change) FILTER (volume IS NULL), 0)::DOUBLE AS range_effect
FROM steps
GROUP BY ALL
