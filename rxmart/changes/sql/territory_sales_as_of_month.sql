-- Monthly totals per territory, by the address that held when the month began.
-- uses: pack_sales, address_history, conform_zip_territories
SELECT
    territory_code,
    month_num,
    count(DISTINCT prescriber_id) AS prescriber_count,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    sum(exact_dollar)::DOUBLE AS trx_dollar
FROM (SELECT *, epoch_us(make_date(2023, month_num, 1)) AS month_start FROM pack_sales)
JOIN address_history USING (prescriber_id)
JOIN conform_zip_territories USING (zip_code)
WHERE (valid_from IS NULL OR epoch_us(valid_from) <= month_start)
    AND (valid_to IS NULL OR epoch_us(valid_to) > month_start)
GROUP BY ALL
