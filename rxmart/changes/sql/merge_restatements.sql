-- Monthly sales with each restated cell replaced by its latest entry.
-- uses: conform_sales
WITH winners AS (
    SELECT
        upper(trim(psbr_id, ' ')) AS prescriber_id, prod_id::VARCHAR AS product_id, month_num,
        nrx_unit, nrx_vol, nrx_dollar, rrx_unit, rrx_vol, rrx_dollar, trx_unit, trx_vol, trx_dollar,
        restatement_id
    FROM rx_restatements
    WHERE psbr_id IS NOT NULL AND prod_id IS NOT NULL AND month_num BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY prescriber_id, product_id, month_num
        ORDER BY issued_at DESC, restatement_id DESC
    ) = 1
)
SELECT *, NULL::BIGINT AS restatement_id
FROM conform_sales
ANTI JOIN winners USING (prescriber_id, product_id, month_num)
UNION ALL
SELECT * FROM winners
