-- Sums over the log of corrections per month.
SELECT month_num, sum(trx_unit)::BIGINT AS trx_unit, sum(trx_vol)::BIGINT AS trx_vol
FROM rx_restatements
GROUP BY ALL
