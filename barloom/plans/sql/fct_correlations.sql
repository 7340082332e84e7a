WITH pairs AS (
    SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM watchlists a
    JOIN watchlists b ON a.watchlist_id = b.watchlist_id AND a.ticker < b.ticker
), returns AS {{fct_daily_returns}}
SELECT a.date, ticker_a, ticker_b,
       round(nullif(corr(a.daily_return, b.daily_return) OVER recent, 'NaN'::DOUBLE), 4) + 0.0
           AS correlation_30d,
       count(*) OVER recent AS obs_count
FROM pairs
JOIN returns a ON a.ticker = ticker_a
JOIN returns b ON b.ticker = ticker_b AND b.date = a.date
WINDOW recent AS (
    PARTITION BY ticker_a, ticker_b
    ORDER BY a.date, a.daily_return NULLS FIRST, b.daily_return NULLS FIRST ROWS 29 PRECEDING)
QUALIFY obs_count = 30
