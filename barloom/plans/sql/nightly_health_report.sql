WITH tickers AS (
    SELECT extracted_at::DATE AS run_date,
           list(verdict = 'ok' ORDER BY extracted_at, fetch_id) AS fetched
    FROM price_fetches f JOIN {{ohlcv_gate}} USING (fetch_id)
    WHERE bar_interval = '1d' AND f.ticker IN (SELECT ticker FROM instruments)
    GROUP BY run_date, f.ticker
), series AS (
    SELECT extracted_at::DATE AS run_date, bool_or(verdict = 'ok') AS answered
    FROM macro_payloads p JOIN {{macro_payload_gate}} USING (payload_id)
    WHERE p.series_id IN (SELECT series_id FROM macro_series)
    GROUP BY run_date, p.series_id
), tasks AS (
    SELECT failed_at::DATE AS run_date, max(try_number) AS tries
    FROM task_failures
    GROUP BY run_date, dag_id, run_id, task_id
)
SELECT run_date,
       count(*) FILTER (fetched[1]) AS tickers_ok,
       count(*) FILTER (list_position(fetched, true) > 1) AS tickers_recovered,
       count(*) FILTER (NOT list_contains(fetched, true)) AS tickers_failed,
       (SELECT count(*) FROM instruments) - count(fetched) AS tickers_skipped,
       count(*) FILTER (answered) AS series_ok,
       count(*) FILTER (NOT answered) AS series_failed,
       count(*) FILTER (tries >= 4) AS tasks_failed,
       count(*) FILTER (tries < 4) AS tasks_retried
FROM (FROM tickers UNION ALL BY NAME FROM series UNION ALL BY NAME FROM tasks)
GROUP BY run_date
