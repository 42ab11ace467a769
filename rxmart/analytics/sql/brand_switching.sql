-- Moves between leading brands from the first half of the year to the second.
-- uses: pack_sales
WITH leaders AS (
    SELECT * FROM (
        SELECT market_code, prescriber_id, month_num > 6 AS is_late, brand_name, sum(t_rx_unit) unit
        FROM pack_sales
        WHERE market_code IS NOT NULL AND brand_name IS NOT NULL
        GROUP BY ALL
    )
    WHERE unit > 0
    QUALIFY row_number() OVER (
        PARTITION BY market_code, prescriber_id, is_late ORDER BY unit DESC, brand_name
    ) = 1
), moves AS (
    SELECT market_code, a.brand_name from_brand, b.brand_name to_brand, count(*) prescriber_count
    FROM leaders a
    JOIN leaders b USING (market_code, prescriber_id)
    WHERE NOT a.is_late AND b.is_late
    GROUP BY ALL
)
SELECT
    *,
    100 * prescriber_count / sum(prescriber_count) OVER (PARTITION BY market_code, from_brand)
        AS from_pct
FROM moves
