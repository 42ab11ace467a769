-- Raw and clean numeric ZIP codes.
SELECT
    zip_code AS raw_value,
    count(*) AS row_count,
    TRY_CAST(if(zip_code SIMILAR TO '\s*[+-]?\d+\s*', zip_code, NULL) AS INTEGER) AS clean_value
FROM prescriber_addresses
GROUP BY zip_code
