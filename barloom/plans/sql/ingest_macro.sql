SELECT date, series_id, metric_name, if(isfinite(value), value, NULL) AS value, extracted_at
FROM (FROM raw_macro UNION ALL BY NAME FROM {{labelled_observations}})
QUALIFY row_number() OVER (
    PARTITION BY date, series_id ORDER BY payload_id DESC NULLS LAST, entry_no DESC) = 1
