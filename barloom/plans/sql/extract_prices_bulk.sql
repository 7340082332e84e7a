SELECT bar_id, fetch_id, date, ticker, open, high, low, close, volume,
       coalesce(dividends, 0) AS dividends, coalesce(stock_splits, 0) AS stock_splits, extracted_at
FROM {{accepted_bars}}
