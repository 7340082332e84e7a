WITH returns AS (
    SELECT date, coalesce(sector, 'unknown') AS name, daily_return
    FROM {{usable_returns}}
    LEFT JOIN instruments USING (ticker)
)
SELECT date, if(name IS NULL, 'market', 'sector') AS grain, coalesce(name, 'all') AS sector,
       count(*) AS ticker_count,
       count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners,
       count(*) FILTER (abs(daily_return) > 0.10::DOUBLE) AS large_moves,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return
FROM returns
GROUP BY GROUPING SETS ((date, name), (date))
