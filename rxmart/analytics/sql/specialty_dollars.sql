-- Each specialty's yearly dollars per prescriber in ascending order, to place quantiles in.
-- uses: pack_sales, conform_prescribers
SELECT specialty, list(dollar ORDER BY dollar) AS dollars
FROM (SELECT prescriber_id, sum(exact_dollar)::DOUBLE AS dollar FROM pack_sales GROUP BY ALL)
LEFT JOIN conform_prescribers USING (prescriber_id)
WHERE dollar IS NOT NULL
GROUP BY ALL
