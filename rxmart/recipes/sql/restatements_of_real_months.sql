-- Corrections for months 1 to 12.
SELECT * FROM rx_restatements WHERE month_num BETWEEN 1 AND 12
