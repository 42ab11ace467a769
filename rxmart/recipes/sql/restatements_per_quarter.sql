-- Corrections per restated quarter.
SELECT
    CASE WHEN month_num BETWEEN 1 AND 12 THEN 'Q' || ((month_num + 2) // 3) END AS quarter,
    count(*) AS row_count
FROM rx_restatements
GROUP BY ALL
