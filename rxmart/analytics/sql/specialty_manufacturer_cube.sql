-- Totals and writers for every subset of specialty, manufacturer and quarter.
-- uses: pack_sales, conform_prescribers
SELECT
    grouping(specialty, prod_mnf, quarter)::INTEGER AS rolled_up,
    specialty, prod_mnf, quarter,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    sum(exact_dollar)::DOUBLE AS trx_dollar,
    count(DISTINCT prescriber_id) FILTER (t_rx_unit > 0) AS writer_count
FROM pack_sales
LEFT JOIN conform_prescribers USING (prescriber_id)
GROUP BY CUBE (specialty, prod_mnf, quarter)
HAVING count(*) > 0
