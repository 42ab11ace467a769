-- Yearly units per prescriber.
-- uses: conform_sales
SELECT prescriber_id, sum(t_rx_unit)::BIGINT AS trx_unit FROM conform_sales GROUP BY ALL
