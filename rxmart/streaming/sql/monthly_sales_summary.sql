-- Control totals of monthly sales per pack and month.
-- uses: pack_sales
SELECT
    product_id, month_num,
    count(*) AS row_count,
    sum(n_rx_unit)::BIGINT AS nrx_unit,
    sum(r_rx_unit)::BIGINT AS rrx_unit,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    sum(exact_dollar)::DOUBLE AS trx_dollar
FROM pack_sales
GROUP BY ALL
