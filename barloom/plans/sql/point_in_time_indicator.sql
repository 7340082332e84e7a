WITH sessions AS (
    SELECT DISTINCT date, ticker, series_id
    FROM {{dated_bars}}
    JOIN instruments USING (ticker)
    WHERE date IS NOT NULL AND series_id IS NOT NULL
), records AS (
    FROM raw_macro WHERE isfinite(value) UNION ALL BY NAME FROM {{accepted_observations}}
), known AS (
    SELECT s.date, s.series_id, r.date AS observation_date, value, extracted_at AS known_at
    FROM (SELECT DISTINCT date, series_id FROM sessions) s
    JOIN records r ON r.series_id = s.series_id AND r.date <= s.date AND extracted_at::DATE <= s.date
    QUALIFY row_number() OVER (
        PARTITION BY s.date, s.series_id
        ORDER BY r.date DESC, extracted_at DESC, payload_id DESC NULLS LAST, entry_no DESC) = 1
)
SELECT date, ticker, series_id, observation_date, value, known_at
FROM sessions
LEFT JOIN known USING (date, series_id)
