-- The business rows that differ once the merged sales and addresses replace the delivered ones.
-- uses: gold_rows, merge_restatements, merge_address_changes
SELECT
    table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
    CASE WHEN b.content IS NULL THEN 'insert' WHEN a.content IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    b.unit AS unit_before, a.unit AS unit_after, b.dollar AS dollar_before, a.dollar AS dollar_after
FROM gold_rows b
FULL JOIN (
-- again: gold_rows with conform_sales=merge_restatements, conform_addresses=merge_address_changes
) a USING (table_name, key)
WHERE b.content IS DISTINCT FROM a.content
