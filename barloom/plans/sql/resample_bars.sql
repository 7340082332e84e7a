WITH members AS (
    SELECT *, unnest(['1wk', '1mo']) AS bar_interval,
           unnest([date_trunc('week', date), date_trunc('month', date)])::DATE AS period_start
    FROM {{unambiguous_prices}}
)
SELECT ticker, bar_interval, period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
       (sum(volume) FILTER (volume >= 0))::BIGINT AS volume,
       sum(dividends) AS dividends, count(*) AS session_count
FROM members
GROUP BY ticker, bar_interval, period_start
