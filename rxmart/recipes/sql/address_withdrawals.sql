-- The deletes in the address log.
SELECT * FROM address_changes WHERE is_delete
