-- The merged sales of each close, from the entries received until then, by brand and month.
-- uses: conform_sales, conform_products
WITH entries AS (
    SELECT
        *, upper(trim(psbr_id, ' ')) AS prescriber_id, prod_id::VARCHAR AS product_id,
        date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month
    FROM rx_restatements
), closes AS (
    SELECT DISTINCT received_month AS close_month FROM entries
), winners AS (
    SELECT * FROM entries JOIN closes ON received_month <= close_month
    WHERE psbr_id IS NOT NULL AND prod_id IS NOT NULL AND month_num BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY close_month, prescriber_id, product_id, month_num
        ORDER BY issued_at DESC, restatement_id DESC
    ) = 1
), merged AS (
    SELECT close_month, product_id, month_num, t_rx_unit, t_rx_dollar, NULL AS restatement_id
    FROM (SELECT * FROM conform_sales, closes)
    ANTI JOIN winners USING (close_month, prescriber_id, product_id, month_num)
    UNION ALL
    SELECT close_month, product_id, month_num, trx_unit, trx_dollar, restatement_id FROM winners
), delivered AS (
    SELECT brand_name, month_num, sum(t_rx_unit) AS delivered_unit
    FROM conform_sales JOIN conform_products ON product_id = prd_pack_id
    GROUP BY ALL
)
SELECT
    close_month, brand_name, month_num,
    coalesce(sum(t_rx_unit), 0)::BIGINT AS trx_unit,
    coalesce(sum(t_rx_dollar::VARCHAR::DECIMAL(28, 4)), 0)::DOUBLE AS trx_dollar,
    count(restatement_id) AS restated_count,
    (coalesce(sum(t_rx_unit), 0) - coalesce(max(delivered_unit), 0))::BIGINT AS unit_revision
FROM merged
JOIN conform_products ON product_id = prd_pack_id
LEFT JOIN delivered USING (brand_name, month_num)
WHERE brand_name IS NOT NULL
    AND 12 * 2023 + month_num <= 12 * year(close_month) + month(close_month)
GROUP BY 1, 2, 3
