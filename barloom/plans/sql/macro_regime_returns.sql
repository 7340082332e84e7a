SELECT ticker,
       CASE WHEN value IS NULL THEN 'unknown' WHEN value < 0 THEN 'inverted' ELSE 'normal' END AS regime,
       count(*) AS session_count, avg(daily_return) AS mean_return,
       avg((daily_return > 0)::INT) AS up_share,
       stddev_samp(daily_return) * sqrt(252) * 100 AS volatility_annualized_pct
FROM {{usable_returns}} r
ASOF LEFT JOIN (FROM {{stg_macro}} WHERE series_id = 'T10Y2Y') m ON r.date >= m.date
GROUP BY ticker, regime
