-- New and refill units per raw sales row and month.
SELECT
    psbr_id, prod_id,
    unnest(range(1, 13))::INTEGER AS month_num,
    unnest([*COLUMNS('_nrx_unit$')]) AS nrx_unit,
    unnest([*COLUMNS('_rrx_unit$')]) AS rrx_unit
FROM rx_sales
