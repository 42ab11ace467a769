-- Each prescriber's year in one row.
-- uses: pack_sales, conform_prescribers, conform_addresses
WITH totals AS (
    SELECT
        prescriber_id,
        sum(t_rx_unit) FILTER (quarter = 'Q1')::BIGINT AS q1_unit,
        sum(t_rx_unit) FILTER (quarter = 'Q2')::BIGINT AS q2_unit,
        sum(t_rx_unit) FILTER (quarter = 'Q3')::BIGINT AS q3_unit,
        sum(t_rx_unit) FILTER (quarter = 'Q4')::BIGINT AS q4_unit,
        sum(exact_dollar)::DOUBLE AS trx_dollar
    FROM pack_sales
    GROUP BY ALL
), written AS (
    SELECT prescriber_id, count(*) AS packs, first(product_id ORDER BY unit DESC, product_id) AS top
    FROM (SELECT prescriber_id, product_id, sum(t_rx_unit) AS unit FROM pack_sales GROUP BY ALL)
    WHERE unit > 0
    GROUP BY ALL
)
SELECT
    prescriber_id, specialty, city, state, q1_unit, q2_unit, q3_unit, q4_unit, trx_dollar,
    coalesce(packs, 0) AS product_count,
    top AS top_product_id
FROM totals
FULL JOIN conform_prescribers USING (prescriber_id)
LEFT JOIN written USING (prescriber_id)
LEFT JOIN conform_addresses USING (prescriber_id)
