SELECT date, series_id, metric_name, value, extracted_at
FROM {{labelled_observations}}
WHERE payload_id IN (
    SELECT max(payload_id) FROM {{macro_payload_gate}} WHERE verdict = 'ok' GROUP BY series_id)
