WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM landing_manifest)) AS run_date, ticker
    FROM instruments
    UNION
    SELECT run_date, ticker FROM landing_manifest
)
SELECT e.run_date, e.ticker, if(count(m.ticker) = 0, 'no_entry', 'empty_path') AS problem
FROM expected e
LEFT JOIN landing_manifest m ON m.run_date = e.run_date AND m.ticker = e.ticker
GROUP BY e.run_date, e.ticker
HAVING count(*) FILTER (path <> '') = 0
