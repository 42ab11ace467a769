-- Monthly sales with their quarter, exact TRx dollars and the pack's attributes, if it is known.
-- uses: conform_sales, conform_products
SELECT
    s.*,
    'Q' || ((month_num + 2) // 3) AS quarter,
    t_rx_dollar::VARCHAR::DECIMAL(28, 4) AS exact_dollar,
    p.*
FROM conform_sales s
LEFT JOIN conform_products p ON s.product_id = p.prd_pack_id
