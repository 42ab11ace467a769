-- Each manufacturer's ten districts with the most units.
-- uses: district_sales
SELECT
    *,
    row_number() OVER (
        PARTITION BY prod_mnf
        ORDER BY total_trx_unit DESC NULLS LAST, district_code, district_name NULLS FIRST
    )::INTEGER AS rank_in_manufacturer
FROM district_sales
QUALIFY rank_in_manufacturer <= 10
