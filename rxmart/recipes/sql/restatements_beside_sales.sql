-- Corrections and delivered units per pack and month.
-- uses: conform_sales
SELECT *
FROM (
    SELECT prod_id::VARCHAR AS product_id, month_num, count(*) AS row_count
    FROM rx_restatements
    GROUP BY ALL
)
LEFT JOIN (
    SELECT product_id, month_num, sum(t_rx_unit)::BIGINT AS trx_unit FROM conform_sales GROUP BY ALL
) USING (product_id, month_num)
