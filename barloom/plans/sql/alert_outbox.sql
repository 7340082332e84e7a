WITH alerts (kind, subject, run_date, message) AS (
    SELECT 'anomaly', 'raw_prices', DATE '2024-09-28', message FROM {{anomaly_digest}}
    UNION ALL
    SELECT 'check', suite_name, DATE '2024-09-28', suite_name || ' validation failed: ' || failed_checks
    FROM {{suite_failure_summary}}
    WHERE NOT success
    UNION ALL
    SELECT 'task', failure_id::VARCHAR, failed_at::DATE, message FROM {{failure_alerts}}
)
SELECT *, json_object('text', ':warning: *nightly-ingest*' || chr(10) || message)::VARCHAR AS payload
FROM alerts
