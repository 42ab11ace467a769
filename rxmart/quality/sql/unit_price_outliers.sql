-- Monthly rows whose price per unit is over five times off their pack's median.
-- uses: conform_sales
SELECT
    prescriber_id, product_id, month_num, t_rx_unit, t_rx_dollar,
    t_rx_dollar / t_rx_unit AS unit_price,
    median(t_rx_dollar / t_rx_unit) OVER (PARTITION BY product_id) AS median_price
FROM conform_sales
WHERE t_rx_unit > 0 AND t_rx_dollar > 0
QUALIFY unit_price > 5 * median_price OR unit_price < median_price / 5
