WITH returns AS {{usable_returns}}
SELECT date, r.ticker,
       covar_samp(r.daily_return, m.daily_return) OVER recent
           / nullif(var_samp(m.daily_return) OVER recent, 0) AS beta,
       nullif(corr(r.daily_return, m.daily_return) OVER recent, 'NaN'::DOUBLE) AS correlation
FROM returns r
JOIN returns m USING (date)
WHERE m.ticker = 'MAININDEX' AND r.ticker <> 'MAININDEX'
WINDOW recent AS (PARTITION BY r.ticker ORDER BY date ROWS 29 PRECEDING)
QUALIFY count(*) OVER recent = 30
