WITH macro AS {{stg_macro}}
SELECT r.date, ticker, close, daily_return, daily_return_pct, volume, m.* EXCLUDE (date)
FROM {{fct_daily_returns}} r
ASOF LEFT JOIN {{indicator_days}} m ON r.date >= m.date
