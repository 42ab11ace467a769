-- Yearly units per pack.
-- uses: conform_sales
SELECT product_id, sum(t_rx_unit)::BIGINT AS trx_unit FROM conform_sales GROUP BY ALL
