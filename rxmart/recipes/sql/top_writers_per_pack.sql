-- Each pack's three largest prescribers.
-- uses: conform_sales
SELECT
    prescriber_id, product_id,
    sum(t_rx_unit)::BIGINT AS trx_unit,
    row_number() OVER (
        PARTITION BY product_id ORDER BY sum(t_rx_unit) DESC NULLS LAST, prescriber_id
    )::INTEGER AS rank_in_pack
FROM conform_sales
GROUP BY prescriber_id, product_id
QUALIFY rank_in_pack <= 3
