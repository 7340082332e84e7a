-- Each slope is fitted on the part of its regressor that the other one does not explain.
WITH returns AS {{usable_returns}}, market AS (
    SELECT r.date, daily_return AS m, round(value - lag(value) OVER (ORDER BY r.date), 6) AS y
    FROM (FROM returns WHERE ticker = 'MAININDEX') r
    ASOF LEFT JOIN (FROM {{stg_macro}} WHERE series_id = 'DGS10') s ON r.date >= s.date
), samples AS (
    SELECT ticker, daily_return AS r, m, y,
           m - y * covar_pop(m, y) OVER own / nullif(var_pop(y) OVER own, 0) AS m_alone,
           y - m * covar_pop(m, y) OVER own / nullif(var_pop(m) OVER own, 0) AS y_alone
    FROM returns
    JOIN market USING (date)
    WHERE ticker <> 'MAININDEX' AND y IS NOT NULL
    WINDOW own AS (PARTITION BY ticker)
), fits AS (
    SELECT ticker, count(*) AS obs_count, avg(r) AS r_mean, avg(m) AS m_mean, avg(y) AS y_mean,
           if(corr(m, y) ** 2 < 1 - 1e-12, regr_slope(r, m_alone), NULL) AS market_beta,
           if(corr(m, y) ** 2 < 1 - 1e-12, regr_slope(r, y_alone), NULL) AS yield_beta
    FROM samples
    GROUP BY ticker
)
SELECT ticker, obs_count, r_mean - market_beta * m_mean - yield_beta * y_mean AS intercept,
       market_beta, yield_beta
FROM fits
WHERE obs_count >= 30
