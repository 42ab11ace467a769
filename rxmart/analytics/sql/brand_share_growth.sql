-- Each brand's quarterly share, rank and growth.
-- uses: pack_sales
SELECT
    *,
    100 * trx_unit / nullif(sum(trx_unit) OVER rivals, 0) AS share_pct,
    (rank() OVER (rivals ORDER BY trx_unit DESC))::INTEGER AS rank_in_market,
    CASE
        WHEN lag(trx_unit) OVER own > 0
            THEN 100 * (trx_unit - lag(trx_unit) OVER own) / lag(trx_unit) OVER own
    END AS growth_pct
FROM (
    SELECT market_code, brand_name, quarter, coalesce(sum(t_rx_unit), 0)::BIGINT AS trx_unit
    FROM pack_sales
    WHERE market_code IS NOT NULL AND brand_name IS NOT NULL
    GROUP BY ALL
)
WINDOW
    rivals AS (PARTITION BY market_code, quarter),
    own AS (PARTITION BY market_code, brand_name ORDER BY quarter)
