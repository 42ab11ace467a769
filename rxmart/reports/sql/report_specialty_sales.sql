-- The default manufacturer's sales per pack and specialty.
-- uses: sales_by_specialty
SELECT * FROM sales_by_specialty WHERE prod_mnf = 'QUILLMERE_LABS'
