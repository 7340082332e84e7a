WITH replayed AS (
    SELECT b.*, run_date
    FROM {{extract_prices_bulk}} b
    JOIN {{land_prices}} USING (fetch_id)
    WHERE run_date <= DATE '2024-10-31'
)
SELECT date, ticker, open, high, low, close, volume,
       first(dividends) OVER arrivals AS dividends,
       first(stock_splits) OVER arrivals AS stock_splits,
       extracted_at
FROM (FROM {{finite_prices}} UNION ALL BY NAME FROM replayed)
WINDOW arrivals AS (PARTITION BY date, ticker ORDER BY run_date NULLS FIRST, bar_id)
QUALIFY lead(date) OVER arrivals IS NULL
