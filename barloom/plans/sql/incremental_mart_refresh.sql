WITH merged_prices AS {{ingest_prices}}
SELECT * FROM (WITH raw_prices AS (FROM merged_prices) FROM {{fct_volatility}})
