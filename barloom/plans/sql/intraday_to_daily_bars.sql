WITH latest AS (
    FROM {{accepted_bars}}
    WHERE bar_interval <> '1d'
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, bar_interval, bar_time)
)
SELECT ticker, bar_interval, date,
       first(open ORDER BY bar_time) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_time) FILTER (close IS NOT NULL) AS close,
       (sum(volume) FILTER (volume >= 0))::BIGINT AS volume,
       count(*) AS bar_count
FROM latest
GROUP BY ticker, bar_interval, date
