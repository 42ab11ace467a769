-- Twelve monthly rows per raw sales row that has both keys.
SELECT
    upper(trim(psbr_id, ' ')) AS prescriber_id,
    prod_id::VARCHAR AS product_id,
    unnest(range(1, 13))::INTEGER AS month_num,
    unnest([*COLUMNS('_nrx_unit$')]) AS n_rx_unit,
    unnest([*COLUMNS('_nrx_vol$')]) AS n_rx_vol,
    unnest([*COLUMNS('_nrx_dollar$')]) AS n_rx_dollar,
    unnest([*COLUMNS('_rrx_unit$')]) AS r_rx_unit,
    unnest([*COLUMNS('_rrx_vol$')]) AS r_rx_vol,
    unnest([*COLUMNS('_rrx_dollar$')]) AS r_rx_dollar,
    unnest([*COLUMNS('_trx_unit$')]) AS t_rx_unit,
    unnest([*COLUMNS('_trx_vol$')]) AS t_rx_vol,
    unnest([*COLUMNS('_trx_dollar$')]) AS t_rx_dollar
FROM rx_sales
WHERE psbr_id IS NOT NULL AND prod_id IS NOT NULL
