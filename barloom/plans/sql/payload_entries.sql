-- Every element of every readable observations array.
WITH arrays AS (
    SELECT * EXCLUDE (payload),
           json_extract(if(json_valid(payload), payload, NULL), '$.observations[*]') AS entries
    FROM macro_payloads
), texts AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS entry_no,
           json_extract_string(unnest(entries), '$.date') AS date_text,
           json_extract_string(unnest(entries), '$.value') AS value_text
    FROM arrays
)
SELECT payload_id, entry_no, series_id, extracted_at,
       value_text IS NOT DISTINCT FROM '.' AS missing,
       try_cast(regexp_extract(date_text, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS date,
       if(regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(value_text AS DOUBLE)), try_cast(value_text AS DOUBLE), NULL) AS value
FROM texts
