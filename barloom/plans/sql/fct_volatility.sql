WITH windows AS (
    SELECT date, ticker, list(daily_return) OVER (
               PARTITION BY ticker ORDER BY date, daily_return NULLS FIRST ROWS 29 PRECEDING) AS held
    FROM {{fct_daily_returns}}
)
SELECT date, ticker,
       round(list_stddev_samp(held) * sqrt(252) * 100, 4) AS volatility_30d_annualized_pct,
       round(list_stddev_samp(held) * 100, 6) AS volatility_30d_daily_pct,
       len(held) AS obs_count
FROM windows
WHERE len(held) = 30
