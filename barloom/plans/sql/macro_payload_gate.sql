WITH shapes AS (
    SELECT payload_id, series_id,
           json_type(if(json_valid(payload), payload, NULL), '$.observations') AS shape
    FROM macro_payloads
)
SELECT payload_id, s.series_id,
       CASE WHEN shape IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
            WHEN count(entry_no) = 0 THEN 'empty'
            WHEN bool_or(NOT missing AND value IS NULL) THEN 'bad_value'
            WHEN bool_or(NOT missing AND date IS NULL) THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       count(entry_no) AS entry_count,
       count(*) FILTER (missing) AS missing_count
FROM shapes s
LEFT JOIN {{payload_entries}} USING (payload_id)
GROUP BY payload_id, s.series_id, shape
