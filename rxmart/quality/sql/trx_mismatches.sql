-- Monthly figures whose total is not new plus refill.
-- uses: conform_sales
SELECT
    prescriber_id, product_id, month_num, measure,
    reported::DOUBLE AS reported, expected::DOUBLE AS expected
FROM (
    SELECT
        *,
        unnest(['unit', 'vol', 'dollar']) AS measure,
        unnest([t_rx_unit, t_rx_vol, t_rx_dollar])::VARCHAR::DECIMAL(28, 4) AS reported,
        unnest([n_rx_unit, n_rx_vol, n_rx_dollar])::VARCHAR::DECIMAL(28, 4)
            + unnest([r_rx_unit, r_rx_vol, r_rx_dollar])::VARCHAR::DECIMAL(28, 4) AS expected
    FROM conform_sales
)
WHERE reported <> expected
