-- One row per pack, with its market's name.
-- uses: cleaned_products, conform_markets
SELECT p.*, m.market_name
FROM (
    SELECT * FROM cleaned_products
    QUALIFY row_number() OVER (
        PARTITION BY prd_pack_id
        ORDER BY market_code NULLS LAST, product_name NULLS LAST, strength NULLS LAST,
            brand_id NULLS LAST, brand_name NULLS LAST, prod_mnf NULLS LAST
    ) = 1
) p
LEFT JOIN conform_markets m USING (market_code)
