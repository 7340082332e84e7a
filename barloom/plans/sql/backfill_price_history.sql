WITH versions AS (
    SELECT *, (open, high, low, close, volume) AS numbers
    FROM (
        FROM {{finite_prices}}
        UNION ALL BY NAME
        FROM {{import_history_files}} WHERE length(ticker) <= 20
    )
)
SELECT date, ticker, open, high, low, close, volume,
       first(dividends) OVER applied AS dividends,
       first(stock_splits) OVER applied AS stock_splits,
       extracted_at, file_id,
       CASE WHEN file_id IS NULL THEN 'untouched'
            WHEN first(file_id) OVER applied IS NOT NULL THEN 'inserted'
            WHEN first(numbers) OVER applied IS NOT DISTINCT FROM numbers THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM versions
WINDOW applied AS (PARTITION BY date, ticker ORDER BY file_id NULLS FIRST, line_no)
QUALIFY lead(date) OVER applied IS NULL
