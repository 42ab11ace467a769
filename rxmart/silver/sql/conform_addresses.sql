-- One address per prescriber.
-- uses: cleaned_addresses
SELECT * FROM cleaned_addresses
QUALIFY row_number() OVER (
    PARTITION BY prescriber_id
    ORDER BY address_1 NULLS LAST, address_2 NULLS LAST, city NULLS LAST, state NULLS LAST, zip_code
) = 1
