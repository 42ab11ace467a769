-- Each pack's monthly, rolling and year-to-date totals.
-- uses: pack_sales
SELECT
    product_id, month_num,
    unit::BIGINT AS trx_unit,
    dollar::DOUBLE AS trx_dollar,
    (sum(unit) OVER (so_far ROWS 2 PRECEDING))::BIGINT AS rolling_unit,
    (sum(unit) OVER so_far)::BIGINT AS ytd_unit,
    (sum(dollar) OVER so_far)::DOUBLE AS ytd_dollar
FROM (
    SELECT product_id, month_num, sum(t_rx_unit) AS unit, sum(exact_dollar) AS dollar
    FROM pack_sales
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY product_id ORDER BY month_num)
