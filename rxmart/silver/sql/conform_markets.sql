-- One name per market code.
-- uses: cleaned_markets
SELECT market_code, min(market_name) AS market_name FROM cleaned_markets GROUP BY market_code
