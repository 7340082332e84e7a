WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island,
           max(date) OVER (PARTITION BY ticker) AS last_date
    FROM {{unambiguous_prices}}
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS session_count, close,
       max(date) = last_date AS is_current
FROM placed
GROUP BY ticker, close, island, last_date
HAVING count(*) >= 5
