-- Every prescriber with a city, ranked there by yearly dollars.
-- uses: pack_sales, conform_prescribers, conform_addresses
SELECT
    *,
    row_number() OVER (
        PARTITION BY city, state ORDER BY total_trx_dollar DESC NULLS LAST, prescriber_id
    )::INTEGER AS rank_in_city
FROM (
    SELECT
        city, state, prescriber_id, first_name, last_name, preferred_name, specialty,
        sum(exact_dollar)::DOUBLE AS total_trx_dollar,
        sum(t_rx_unit)::BIGINT AS total_trx_unit
    FROM pack_sales
    JOIN conform_addresses USING (prescriber_id)
    LEFT JOIN conform_prescribers USING (prescriber_id)
    WHERE city IS NOT NULL
    GROUP BY ALL
)
