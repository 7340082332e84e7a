SELECT date, ticker, open, high, low, close, volume,
       first(dividends) OVER arrivals AS dividends,
       first(stock_splits) OVER arrivals AS stock_splits,
       extracted_at
FROM (FROM {{finite_prices}} UNION ALL BY NAME FROM {{extract_prices_bulk}})
WINDOW arrivals AS (PARTITION BY date, ticker ORDER BY bar_id NULLS FIRST)
QUALIFY lead(date) OVER arrivals IS NULL
