-- The default manufacturer's places in the overall top ten.
-- uses: top_districts
SELECT * FROM top_districts WHERE prod_mnf = 'QUILLMERE_LABS'
