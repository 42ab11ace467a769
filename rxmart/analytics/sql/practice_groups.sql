-- Prescribers that shared sites tie together, from all that each can reach.
-- uses: cleaned_addresses, conform_sales
WITH RECURSIVE sites AS (
    SELECT DISTINCT prescriber_id, zip_code, nullif(upper(address_1), '') AS street
    FROM cleaned_addresses
    WHERE prescriber_id <> ''
), links AS (
    SELECT DISTINCT a.prescriber_id AS near, b.prescriber_id AS far
    FROM sites a
    JOIN sites b USING (zip_code, street)
), reach (prescriber_id, other) AS (
    SELECT DISTINCT prescriber_id, prescriber_id FROM sites
    UNION
    SELECT prescriber_id, far FROM reach JOIN links ON near = other
)
SELECT
    prescriber_id,
    min(other) AS group_id,
    count(*) AS group_size,
    coalesce(sum(unit), 0)::BIGINT AS group_trx_unit
FROM reach
LEFT JOIN (
    SELECT prescriber_id AS other, sum(t_rx_unit) AS unit FROM conform_sales GROUP BY ALL
) USING (other)
GROUP BY prescriber_id
