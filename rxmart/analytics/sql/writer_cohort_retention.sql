-- Writers of each brand per month, by the month in which they first wrote it.
-- uses: pack_sales
WITH months AS (
    SELECT *, min(month_num) FILTER (writes) OVER (PARTITION BY brand_name, prescriber_id) AS began
    FROM (
        SELECT brand_name, prescriber_id, month_num, sum(t_rx_unit) > 0 AS writes
        FROM pack_sales
        WHERE brand_name IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    brand_name, began AS first_month, month_num,
    count(*) AS cohort_size,
    count(*) FILTER (writes) AS writer_count,
    100 * count(*) FILTER (writes) / count(*) AS retained_pct
FROM months
WHERE month_num >= began
GROUP BY ALL
