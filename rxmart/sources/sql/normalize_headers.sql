-- The header fields of sales and address files, and whether their feed has them.
-- uses: header_columns
SELECT
    *,
    regexp_full_match(
        lower(column_name),
        CASE
            WHEN starts_with(file_name, 'sales_')
                THEN 'psbr_id|prod_id|month_([1-9]|1[0-2])_[nrt]rx_(unit|vol|dollar)'
            ELSE 'person_code|address_[12]|city|state|zip_code'
        END
    ) AS is_expected
FROM header_columns
WHERE starts_with(file_name, 'sales_') OR starts_with(file_name, 'address_')
