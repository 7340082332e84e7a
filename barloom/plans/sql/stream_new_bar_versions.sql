SELECT DISTINCT ticker, bar_time, open, high, low, close, volume
FROM {{dated_bars}}
WHERE date IS NOT NULL
