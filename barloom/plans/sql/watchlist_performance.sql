WITH days AS (
    SELECT watchlist_id, date, count(*) AS member_count, avg(daily_return) AS daily_return
    FROM (SELECT DISTINCT * FROM watchlists)
    JOIN {{usable_returns}} USING (ticker)
    GROUP BY watchlist_id, date
)
SELECT *, product(1 + daily_return) OVER (PARTITION BY watchlist_id ORDER BY date) AS growth,
       if(count(*) OVER recent = 30, stddev_samp(daily_return) OVER recent * sqrt(252) * 100, NULL)
           AS volatility_30d_annualized_pct
FROM days
WINDOW recent AS (PARTITION BY watchlist_id ORDER BY date ROWS 29 PRECEDING)
