-- The earliest log entry per raw id.
SELECT * FROM address_changes
QUALIFY row_number() OVER (PARTITION BY person_code ORDER BY changed_at, change_id) = 1
