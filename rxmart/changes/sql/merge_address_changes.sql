-- Each prescriber's address after their last change.
-- uses: address_events
SELECT prescriber_id, address_1, address_2, city, state, zip_code, change_id
FROM address_events
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY prescriber_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
