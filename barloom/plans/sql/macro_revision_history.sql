WITH arrivals AS (
    FROM raw_macro WHERE isfinite(value)
    UNION ALL BY NAME
    FROM {{labelled_observations}} QUALIFY entry_no = max(entry_no) OVER (PARTITION BY payload_id, date)
), steps AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id, date ORDER BY payload_id NULLS FIRST) AS old_value
    FROM arrivals
)
SELECT series_id, date,
       (row_number() OVER (PARTITION BY series_id, date ORDER BY payload_id))::INT AS revision_no,
       old_value, value AS new_value, payload_id, extracted_at
FROM steps
WHERE value <> old_value
