-- Each pack's share of its market. Shares are rounded from their shortest decimal text.
-- uses: pack_sales
WITH per_pack AS (
    SELECT
        market_code, market_name, product_id, product_name, prod_mnf,
        sum(t_rx_unit) AS unit, sum(t_rx_vol) AS vol, sum(exact_dollar) AS dollar
    FROM pack_sales
    GROUP BY ALL
), per_market AS (
    SELECT market_code, market_name, sum(unit) AS unit, sum(vol) AS vol, sum(dollar) AS dollar
    FROM per_pack
    GROUP BY ALL
)
SELECT
    p.market_code, p.market_name, product_id, product_name, prod_mnf,
    p.unit::BIGINT AS product_trx_unit,
    p.vol::BIGINT AS product_trx_vol,
    p.dollar::DOUBLE AS product_trx_dollar,
    m.unit::BIGINT AS market_trx_unit,
    m.vol::BIGINT AS market_trx_vol,
    m.dollar::DOUBLE AS market_trx_dollar,
    round((p.unit::DOUBLE / nullif(m.unit, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS market_share_pct,
    round((p.vol::DOUBLE / nullif(m.vol, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS market_share_vol,
    round((p.dollar::DOUBLE / nullif(m.dollar, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS market_share_dollar
FROM per_pack p
LEFT JOIN per_market m ON m.market_code = p.market_code AND m.market_name = p.market_name
