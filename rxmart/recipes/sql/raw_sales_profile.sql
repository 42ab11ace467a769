-- Nulls per column of the raw sales table.
SELECT column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM rx_sales)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
