-- Each market's writers in ten bands of about equal units.
-- uses: pack_sales
SELECT
    *,
    coalesce(sum(trx_unit) OVER larger, 0)::BIGINT AS unit_ahead,
    (10 - 10 * coalesce(sum(trx_unit) OVER larger, 0) // sum(trx_unit) OVER market)::INTEGER decile
FROM (
    SELECT market_code, prescriber_id, sum(t_rx_unit)::BIGINT AS trx_unit
    FROM pack_sales
    WHERE market_code IS NOT NULL
    GROUP BY ALL
    HAVING trx_unit > 0
)
WINDOW
    market AS (PARTITION BY market_code),
    larger AS (
        PARTITION BY market_code ORDER BY trx_unit DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
