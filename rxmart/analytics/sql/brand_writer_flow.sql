-- Each brand's new, continuing, returning and lapsed writers per month.
-- uses: pack_sales
WITH months AS (
    SELECT brand_name, prescriber_id, month_num, coalesce(sum(t_rx_unit), 0) > 0 AS writes
    FROM pack_sales
    WHERE brand_name IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        lag(writes, 1, false) OVER own AS wrote_last_month,
        count(*) FILTER (writes) OVER own AS months_written
    FROM months
    WINDOW own AS (PARTITION BY brand_name, prescriber_id ORDER BY month_num)
)
SELECT
    brand_name, month_num,
    count(*) FILTER (writes) AS writer_count,
    count(*) FILTER (writes AND months_written = 1) AS new_count,
    count(*) FILTER (writes AND wrote_last_month) AS continuing_count,
    count(*) FILTER (writes AND months_written > 1 AND NOT wrote_last_month) AS returning_count,
    count(*) FILTER (wrote_last_month AND NOT writes) AS lapsed_count
FROM compared
GROUP BY ALL
