-- Every version of each prescriber's address.
-- uses: address_events
WITH states AS (
    SELECT *, if(is_delete, NULL, [address_1, address_2, city, state, zip_code]) AS address
    FROM address_events
    QUALIFY row_number() OVER (PARTITION BY prescriber_id, changed_at ORDER BY change_id DESC) = 1
), moves AS (
    SELECT * FROM states
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY prescriber_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    prescriber_id,
    (count(address) OVER in_time)::INTEGER AS version_no,
    address_1, address_2, city, state, zip_code,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY prescriber_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_delete
