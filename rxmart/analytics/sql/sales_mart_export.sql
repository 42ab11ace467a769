-- Monthly sales with all their attributes.
-- uses: pack_sales, conform_prescribers, conform_addresses
SELECT
    prescriber_id, product_id, month_num, quarter, specialty, city, state, zip_code,
    market_name, brand_name, prod_mnf, t_rx_unit, t_rx_vol, t_rx_dollar
FROM pack_sales
LEFT JOIN conform_prescribers USING (prescriber_id)
LEFT JOIN conform_addresses USING (prescriber_id)
