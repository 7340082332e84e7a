-- Accepted values of the configured series from 2020 on, with their friendly names.
SELECT date, series_id, metric_name, value, extracted_at, payload_id, entry_no
FROM {{accepted_observations}}
JOIN macro_series USING (series_id)
WHERE date >= DATE '2020-01-01'
