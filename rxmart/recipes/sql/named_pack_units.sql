-- Yearly units per pack, with the pack's attributes.
-- uses: stored_pack_units, conform_products
SELECT * EXCLUDE (prd_pack_id, market_name)
FROM stored_pack_units
LEFT JOIN conform_products ON product_id = prd_pack_id
