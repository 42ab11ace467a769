-- Each id with the record of the person that chains of probable duplicates make it part of.
-- uses: probable_duplicate_prescribers, pack_sales
WITH RECURSIVE links(a, b) AS (
    SELECT prescriber_id_a, prescriber_id_b FROM probable_duplicate_prescribers
    UNION ALL
    SELECT prescriber_id_b, prescriber_id_a FROM probable_duplicate_prescribers
), reached(prescriber_id, other) AS (
    SELECT prescriber_id, prescriber_id
    FROM (SELECT prescriber_id FROM conform_prescribers UNION SELECT prescriber_id FROM pack_sales)
    UNION
    SELECT prescriber_id, b FROM reached JOIN links ON a = other
), ids AS (
    SELECT prescriber_id, min(other) AS master_id FROM reached GROUP BY ALL
), records AS (
    SELECT
        master_id, count(*) AS id_count,
        arg_min(nullif(COLUMNS('_name$|^specialty$'), ''), prescriber_id)
    FROM ids LEFT JOIN conform_prescribers USING (prescriber_id)
    GROUP BY master_id
), totals AS (
    SELECT master_id, sum(t_rx_unit)::BIGINT AS trx_unit, sum(exact_dollar)::DOUBLE AS trx_dollar
    FROM pack_sales JOIN ids USING (prescriber_id)
    GROUP BY ALL
), ranks AS (
    SELECT master_id, row_number() OVER (
        PARTITION BY city, state ORDER BY trx_dollar DESC NULLS LAST, master_id
    )::INTEGER AS rank_in_city
    FROM totals JOIN conform_addresses ON master_id = prescriber_id
    WHERE city IS NOT NULL
    QUALIFY rank_in_city <= 5
)
SELECT *
FROM ids
JOIN records USING (master_id)
LEFT JOIN totals USING (master_id)
LEFT JOIN ranks USING (master_id)
