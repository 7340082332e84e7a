-- The stored, delivered and reviewed daily bars that moved by more than 10%.
WITH bars AS (
    SELECT * FROM (
        SELECT 'stored' AS origin, 0::BIGINT AS row_id, date, ticker, close FROM raw_prices
        UNION
        SELECT 'delivered', bar_id, date, ticker, close FROM {{accepted_bars}} WHERE bar_interval = '1d'
        UNION
        SELECT 'reviewed', label_id, date, ticker, close FROM bar_labels
    )
    WHERE isfinite(close) AND close > 0
), settled AS (
    FROM bars
    WHERE origin <> 'reviewed'
    QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY origin = 'stored', row_id DESC) = 1
)
SELECT b.*, s.close AS prev_close, (b.close - s.close) / s.close AS price_move
FROM bars b
ASOF JOIN settled s ON b.ticker = s.ticker AND b.date > s.date
WHERE abs(price_move) > 0.10
