WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS recency
    FROM {{unambiguous_prices}}
    WHERE date <= DATE '2024-09-28'
), members AS (
    SELECT *, unnest([
        if(recency <= 1, '1d', NULL), if(recency <= 5, '5d', NULL),
        if(date > DATE '2024-08-28', '1mo', NULL), if(date > DATE '2024-06-28', '3mo', NULL),
        if(date > DATE '2024-03-28', '6mo', NULL), if(date > DATE '2023-09-28', '1y', NULL),
        if(date > DATE '2022-09-28', '2y', NULL), if(date > DATE '2019-09-28', '5y', NULL),
        if(date > DATE '2014-09-28', '10y', NULL), if(year(date) = 2024, 'ytd', NULL), 'max'
    ]) AS period_name
    FROM sessions
)
SELECT ticker, period_name, count(*) AS session_count, min(date) AS first_date, max(date) AS last_date,
       last(close ORDER BY date) / nullif(first(close ORDER BY date), 0) - 1 AS price_change
FROM members
WHERE period_name IS NOT NULL
GROUP BY ticker, period_name
