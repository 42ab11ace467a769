-- Each territory's ten largest writers of only the default manufacturer's rivals.
-- uses: pack_sales, conform_addresses, conform_zip_territories
WITH units AS (
    SELECT
        prescriber_id,
        coalesce(sum(t_rx_unit) FILTER (prod_mnf = 'QUILLMERE_LABS'), 0) AS own_unit,
        sum(t_rx_unit) FILTER (prod_mnf IS DISTINCT FROM 'QUILLMERE_LABS') AS rival_unit
    FROM pack_sales
    WHERE market_code IN (
        SELECT market_code FROM conform_products WHERE prod_mnf = 'QUILLMERE_LABS'
    )
    GROUP BY ALL
)
SELECT
    territory_code, prescriber_id, rival_unit::BIGINT AS rival_unit,
    row_number() OVER (PARTITION BY territory_code ORDER BY rival_unit DESC, prescriber_id)::INTEGER
        AS target_rank
FROM units
JOIN conform_addresses USING (prescriber_id)
JOIN conform_zip_territories USING (zip_code)
WHERE rival_unit > 0 AND own_unit <= 0
QUALIFY target_rank <= 10
