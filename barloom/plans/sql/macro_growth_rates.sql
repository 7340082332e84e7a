WITH observed AS (
    SELECT series_id, date, value::VARCHAR::DECIMAL(18, 6) AS value,
           date_trunc('month', date)::DATE AS month_start
    FROM {{stg_macro}}
    WHERE date <= DATE '2024-09-28'
), months AS (
    SELECT series_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM observed
    GROUP BY series_id
), levels AS (
    SELECT m.*, o.value::DECIMAL(20, 6) AS level
    FROM months m
    ASOF JOIN observed o ON m.series_id = o.series_id AND last_day(m.month_start) >= o.date
)
SELECT l.series_id, l.month_start, count(o.value) AS obs_count,
       sum(o.value)::DOUBLE / count(o.value) AS mean_value, l.level::DOUBLE AS value,
       (l.level - e.level)::DOUBLE AS year_change,
       if(e.level > 0, (l.level - e.level)::DOUBLE / e.level::DOUBLE * 100, NULL) AS year_change_pct
FROM levels l
LEFT JOIN levels e ON e.series_id = l.series_id AND e.month_start + INTERVAL 1 YEAR = l.month_start
LEFT JOIN observed o ON o.series_id = l.series_id AND o.month_start = l.month_start
GROUP BY l.series_id, l.month_start, l.level, e.level
