-- Raw and clean street lines.
SELECT
    address_1 AS raw_value,
    count(*) AS row_count,
    trim(address_1, ' ') AS clean_value
FROM prescriber_addresses
GROUP BY address_1
