-- Clean market rows, with all rows of a repeated code.
SELECT upper(trim(mkt_cd, ' ')) AS market_code, upper(trim(mkt_nm, ' ')) AS market_name
FROM market_definition
WHERE mkt_cd IS NOT NULL AND mkt_nm IS NOT NULL
