-- The rows of the raw product table.
SELECT count(*) AS row_count FROM product_master
