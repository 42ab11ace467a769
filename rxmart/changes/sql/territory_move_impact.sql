-- Each territory's units and prescribers before and after the address changes.
-- uses: conform_sales, merge_address_changes, conform_zip_territories
WITH units AS (
    SELECT prescriber_id, coalesce(sum(t_rx_unit), 0) AS unit FROM conform_sales GROUP BY ALL
), earlier AS (
    SELECT prescriber_id, territory_code, unit
    FROM units
    JOIN conform_addresses USING (prescriber_id)
    JOIN conform_zip_territories USING (zip_code)
), later AS (
    SELECT prescriber_id, territory_code, unit
    FROM units
    JOIN merge_address_changes USING (prescriber_id)
    JOIN conform_zip_territories USING (zip_code)
)
SELECT
    territory_code,
    coalesce(sum(earlier.unit), 0)::BIGINT AS unit_before,
    coalesce(sum(later.unit), 0)::BIGINT AS unit_after,
    count(*) - count(earlier.unit) AS prescribers_gained,
    count(*) - count(later.unit) AS prescribers_lost
FROM earlier
FULL JOIN later USING (prescriber_id, territory_code)
GROUP BY ALL
