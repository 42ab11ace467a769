-- Each city's share of its state's prescribers.
-- uses: conform_addresses
SELECT
    *,
    if(state IS NULL, NULL, sum(in_city) OVER (PARTITION BY state))::BIGINT AS in_state,
    round((in_city / in_state * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS share_pct
FROM (SELECT state, city, count(*) AS in_city FROM conform_addresses GROUP BY ALL)
