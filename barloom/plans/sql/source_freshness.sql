WITH symbols (feed, symbol) AS (
    SELECT 'prices', ticker FROM instruments UNION ALL SELECT 'macro', series_id FROM macro_series
), stored (feed, symbol, date, extracted_at) AS (
    SELECT 'prices', ticker, date, extracted_at FROM raw_prices WHERE isfinite(close)
    UNION ALL
    SELECT 'macro', series_id, date, extracted_at FROM raw_macro WHERE isfinite(value)
)
SELECT feed, symbol, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
       (DATE '2024-09-28' - max(date))::INT AS age_days, max(extracted_at) AS last_extracted_at
FROM symbols
LEFT JOIN (FROM stored WHERE date <= DATE '2024-09-28') USING (feed, symbol)
GROUP BY feed, symbol
