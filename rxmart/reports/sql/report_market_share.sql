-- The default manufacturer's packs with their shares of the whole market.
-- uses: market_share
SELECT * FROM market_share WHERE prod_mnf = 'QUILLMERE_LABS'
