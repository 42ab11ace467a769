-- Each market's leader and concentration per quarter.
-- uses: pack_sales
WITH sellers AS (
    SELECT
        market_code, quarter, prod_mnf,
        sum(t_rx_unit) AS unit,
        100 * unit / sum(unit) OVER (PARTITION BY market_code, quarter) AS share
    FROM pack_sales
    WHERE market_code IS NOT NULL AND prod_mnf IS NOT NULL
    GROUP BY market_code, quarter, prod_mnf
    HAVING unit > 0
)
SELECT
    market_code, quarter,
    count(*) AS manufacturer_count,
    sum(unit)::BIGINT AS trx_unit,
    first(prod_mnf ORDER BY unit DESC, prod_mnf) AS leader,
    max(share) AS leader_share_pct,
    10000 * sum(unit * unit)::DOUBLE / pow(sum(unit), 2) AS hhi
FROM sellers
GROUP BY ALL
