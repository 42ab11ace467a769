-- Raw and clean ZIP codes.
SELECT
    zip_code AS raw_value,
    count(*) AS row_count,
    lpad(trim(zip_code, ' '), 5, '0') AS clean_value
FROM prescriber_addresses
GROUP BY zip_code
