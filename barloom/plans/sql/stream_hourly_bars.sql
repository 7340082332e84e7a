WITH latest AS (
    SELECT b.*, bar_interval,
           date_trunc('hour', try_strptime(left(bar_time, 16), '%Y-%m-%dT%H:%M')) AS hour_start
    FROM {{dated_bars}} b
    JOIN price_fetches USING (fetch_id)
    WHERE bar_interval IN ('1m', '5m', '15m')
      AND regexp_matches(bar_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') AND hour_start IS NOT NULL
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY b.ticker, bar_interval, bar_time)
)
SELECT ticker, bar_interval, hour_start,
       first(open ORDER BY bar_time) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_time) FILTER (close IS NOT NULL) AS close,
       (sum(volume) FILTER (volume >= 0))::BIGINT AS volume,
       count(*) AS bar_count
FROM latest
GROUP BY ticker, bar_interval, hour_start
