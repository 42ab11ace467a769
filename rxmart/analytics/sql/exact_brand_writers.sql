-- The exact figures that the estimates of brand writers are held against.
-- uses: pack_sales
SELECT
    brand_name, period,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    count(DISTINCT prescriber_id) AS writers
FROM (SELECT *, unnest([quarter, 'YEAR']) AS period FROM pack_sales)
WHERE brand_name IS NOT NULL AND t_rx_unit > 0
GROUP BY ALL
