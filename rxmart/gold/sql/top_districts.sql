-- The ten pairs of district and manufacturer with the most units.
-- uses: district_sales
SELECT * FROM district_sales
ORDER BY total_trx_unit DESC NULLS LAST, district_code, district_name NULLS FIRST,
    prod_mnf NULLS FIRST
LIMIT 10
