-- Raw and clean pack ids.
SELECT
    prod_id AS raw_value,
    count(*) AS row_count,
    prod_id::VARCHAR AS clean_value
FROM rx_sales
GROUP BY prod_id
