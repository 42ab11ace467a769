-- All districts by yearly units, counting a sale once in each.
-- uses: pack_sales, prescriber_routes
SELECT *, (rank() OVER (ORDER BY trx_unit DESC NULLS LAST))::INTEGER AS district_rank
FROM (
    SELECT
        district_code, district_name,
        sum(t_rx_unit)::BIGINT AS trx_unit,
        sum(exact_dollar)::DOUBLE AS trx_dollar
    FROM pack_sales
    JOIN (SELECT DISTINCT prescriber_id, district_code FROM prescriber_routes) USING (prescriber_id)
    JOIN (
        SELECT district_code, min(district_name) AS district_name
        FROM resolve_geography
        GROUP BY ALL
    ) USING (district_code)
    GROUP BY ALL
)
