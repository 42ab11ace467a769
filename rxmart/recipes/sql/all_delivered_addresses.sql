-- The address feed and its log together.
SELECT * FROM prescriber_addresses UNION ALL BY NAME SELECT * FROM address_changes
