WITH gaps AS (
    SELECT ticker, count(*) AS gap_count, sum(missing_sessions)::BIGINT AS missing_sessions,
           min(gap_start) AS first_missing
    FROM {{session_gaps}}
    GROUP BY ticker
), counted AS (
    SELECT gaps.*, len([
        day FOR day IN generate_series(first_missing, DATE '2024-09-28', INTERVAL 1 DAY)
        IF (trades_weekends OR isodow(day) < 6) AND NOT list_contains(holidays, day::DATE)
    ]) AS sessions
    FROM gaps JOIN instruments USING (ticker) JOIN exchanges USING (exchange_code)
)
SELECT * EXCLUDE (sessions),
       CASE WHEN sessions <= 1 THEN '1d'
            WHEN sessions <= 5 THEN '5d'
            WHEN first_missing > DATE '2024-08-28' THEN '1mo'
            WHEN first_missing > DATE '2024-06-28' THEN '3mo'
            WHEN first_missing > DATE '2024-03-28' THEN '6mo'
            WHEN first_missing > DATE '2023-12-31' THEN 'ytd'
            WHEN first_missing > DATE '2023-09-28' THEN '1y'
            WHEN first_missing > DATE '2022-09-28' THEN '2y'
            WHEN first_missing > DATE '2019-09-28' THEN '5y'
            WHEN first_missing > DATE '2014-09-28' THEN '10y'
            ELSE 'max' END AS fetch_period
FROM counted
