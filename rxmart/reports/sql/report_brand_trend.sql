-- The default manufacturer's brands by quarter.
-- uses: brand_quarter_trend
SELECT * FROM brand_quarter_trend WHERE prod_mnf = 'QUILLMERE_LABS'
