WITH moves AS (
    SELECT ticker, date, lag(date) OVER history AS prev_date,
           close, lag(close) OVER history AS prev_close,
           (close - prev_close) / nullif(prev_close, 0) AS price_move
    FROM {{finite_prices}}
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT *, len([run FOR run IN [prev_date + 1, prev_date + 2, prev_date + 3]
               IF run > date AND isodow(run) BETWEEN 2 AND 6])::INT AS alert_count
FROM moves
WHERE abs(price_move) > 0.10::DOUBLE
