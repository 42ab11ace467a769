-- Clean keys without a match, with their numbers of rows.
-- uses: conform_sales, conform_products, conform_prescribers, conform_addresses
-- uses: conform_zip_territories, resolve_geography
SELECT link, key_value, count(*) AS row_count
FROM (
    SELECT 'sales_product', product_id FROM conform_sales
    WHERE product_id NOT IN (SELECT prd_pack_id FROM conform_products)
    UNION ALL
    SELECT 'sales_prescriber', prescriber_id FROM conform_sales
    WHERE prescriber_id NOT IN (SELECT prescriber_id FROM conform_prescribers)
    UNION ALL
    SELECT 'sales_address', prescriber_id FROM conform_sales
    WHERE prescriber_id NOT IN (SELECT prescriber_id FROM conform_addresses)
    UNION ALL
    SELECT 'address_zip', zip_code FROM conform_addresses
    WHERE zip_code NOT IN (SELECT zip_code FROM conform_zip_territories)
    UNION ALL
    SELECT 'zip_territory', territory_code FROM conform_zip_territories
    WHERE territory_code NOT IN (SELECT territory_code FROM resolve_geography)
    UNION ALL
    SELECT 'product_market', market_code FROM conform_products
    WHERE market_code NOT IN (SELECT market_code FROM conform_markets)
) orphans (link, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
