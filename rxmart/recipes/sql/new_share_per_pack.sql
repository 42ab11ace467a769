-- The rounded percentage of each pack's units that are new prescriptions.
-- uses: conform_sales
SELECT
    product_id,
    sum(n_rx_unit)::BIGINT AS nrx_unit,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    round((nrx_unit / nullif(trx_unit, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS new_pct
FROM conform_sales
GROUP BY product_id
