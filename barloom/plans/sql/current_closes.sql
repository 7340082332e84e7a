-- The last usable delivered close of each date and ticker, with the move from the one before.
WITH closes AS (
    SELECT ticker, date, arg_max(close, bar_id) AS close
    FROM {{dated_bars}}
    WHERE date IS NOT NULL AND close > 0
    GROUP BY ticker, date
)
SELECT ticker, date, lag(date) OVER history AS prev_date, close, lag(close) OVER history AS prev_close,
       (close - prev_close) / prev_close AS price_move
FROM closes
WINDOW history AS (PARTITION BY ticker ORDER BY date)
