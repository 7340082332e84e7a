WITH days AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM raw_prices
    WHERE date <= DATE '2024-09-28'
    GROUP BY ticker
), sessions AS (
    SELECT d.ticker, d.date, p.date IS NULL AS missing,
           count(p.date) OVER (PARTITION BY d.ticker ORDER BY d.date) AS stored_so_far
    FROM days d
    JOIN instruments USING (ticker)
    JOIN exchanges USING (exchange_code)
    LEFT JOIN raw_prices p ON p.ticker = d.ticker AND p.date = d.date
    WHERE (trades_weekends OR isodow(d.date) < 6) AND NOT list_contains(holidays, d.date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_sessions
FROM sessions
WHERE missing
GROUP BY ticker, stored_so_far
