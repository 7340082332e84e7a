WITH recent AS (FROM raw_prices WHERE date >= DATE '2024-09-25')
SELECT ticker, date, close, prev_close,
       (price_move * 100)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS return_pct,
       row_number() OVER (ORDER BY date DESC, ticker) AS alert_no
FROM (WITH raw_prices AS (FROM recent) FROM {{anomaly_schedule_replay}})
