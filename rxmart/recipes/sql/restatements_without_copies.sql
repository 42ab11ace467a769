-- Each correction once.
SELECT DISTINCT * FROM rx_restatements
