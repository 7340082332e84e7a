WITH chosen AS (
    SELECT max(payload_id) AS payload_id
    FROM macro_payloads p
    JOIN {{macro_payload_gate}} USING (payload_id)
    WHERE verdict = 'ok'
    GROUP BY p.series_id, p.extracted_at::DATE
)
SELECT extracted_at::DATE AS run_date,
       strftime(min(extracted_at), 'macro/%Y/%m/%d/macro_bundle.parquet') AS landing_key,
       count(DISTINCT series_id) AS series_count, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM {{labelled_observations}}
JOIN chosen USING (payload_id)
GROUP BY run_date
