-- Fourth-quarter goals by largest remainders, and each territory's share of its own.
-- uses: pack_sales, conform_addresses, conform_zip_territories
WITH totals AS (
    SELECT
        territory_code,
        coalesce(sum(t_rx_unit) FILTER (month_num <= 9), 0) AS base,
        coalesce(sum(t_rx_unit) FILTER (month_num > 9), 0) AS actual
    FROM pack_sales
    JOIN conform_addresses USING (prescriber_id)
    JOIN conform_zip_territories USING (zip_code)
    WHERE prod_mnf = 'QUILLMERE_LABS'
    GROUP BY ALL
), shares AS (
    SELECT *, overall // 3 * greatest(base, 0) AS claim, greatest(overall, 1) AS divisor
    FROM (SELECT *, sum(greatest(base, 0)) OVER () AS overall FROM totals)
), goals AS (
    SELECT *, claim // divisor + (
        row_number() OVER (ORDER BY claim % divisor DESC, territory_code)
        <= overall // 3 - sum(claim // divisor) OVER ()
    )::INTEGER AS goal
    FROM shares
)
SELECT
    territory_code, base::BIGINT AS base_unit, goal::BIGINT AS goal_unit,
    actual::BIGINT AS actual_unit,
    100 * actual / nullif(goal, 0) AS attainment_pct,
    CASE WHEN goal > 0 THEN rank() OVER (ORDER BY actual / nullif(goal, 0) DESC NULLS LAST)
    END::INTEGER AS attainment_rank
FROM goals
