-- Each brand's shares of new and of all prescriptions.
-- uses: pack_sales
SELECT
    *,
    100 * nrx_unit / nullif(trx_unit, 0) AS new_pct,
    100 * nrx_unit / nullif(sum(nrx_unit) OVER (PARTITION BY market_code), 0) AS nrx_share_pct,
    100 * trx_unit / nullif(sum(trx_unit) OVER (PARTITION BY market_code), 0) AS trx_share_pct
FROM (
    SELECT
        market_code, brand_name,
        coalesce(sum(n_rx_unit), 0)::BIGINT AS nrx_unit,
        coalesce(sum(r_rx_unit), 0)::BIGINT AS rrx_unit,
        coalesce(sum(t_rx_unit), 0)::BIGINT AS trx_unit
    FROM pack_sales
    WHERE market_code IS NOT NULL AND brand_name IS NOT NULL
    GROUP BY ALL
)
