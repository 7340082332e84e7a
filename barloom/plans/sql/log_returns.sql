SELECT date, ticker, close, prev_close, ln(nullif(close, 0) / nullif(prev_close, 0)) AS log_return
FROM {{fct_daily_returns}}
