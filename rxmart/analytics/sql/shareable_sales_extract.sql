-- Each pair of prescriber and brand at the first level where five of those still left are alike.
-- uses: pack_sales, conform_prescribers, conform_addresses
WITH pairs AS (
    SELECT
        prescriber_id, brand_name, specialty, state, city,
        sum(t_rx_unit) AS unit, coalesce(sum(exact_dollar), 0) AS dollar
    FROM pack_sales
    LEFT JOIN conform_prescribers USING (prescriber_id)
    LEFT JOIN conform_addresses USING (prescriber_id)
    WHERE brand_name IS NOT NULL
    GROUP BY ALL
    HAVING unit > 0
), by_city AS (
    SELECT *, count(*) OVER (PARTITION BY brand_name, specialty, state, city) < 5 AS past_0
    FROM pairs
), by_state AS (
    SELECT *,
        past_0 AND count(*) OVER (PARTITION BY brand_name, specialty, state, past_0) < 5 AS past_1
    FROM by_city
), by_specialty AS (
    SELECT *, past_1 AND count(*) OVER (PARTITION BY brand_name, specialty, past_1) < 5 AS past_2
    FROM by_state
)
SELECT
    past_0::INTEGER + past_1::INTEGER + past_2::INTEGER AS coarse_level,
    brand_name,
    if(past_2, NULL, specialty) AS specialty,
    if(past_1, NULL, state) AS state,
    if(past_0, NULL, city) AS city,
    count(*) AS prescriber_count, sum(unit)::BIGINT AS trx_unit, sum(dollar)::DOUBLE AS trx_dollar
FROM by_specialty
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 5
