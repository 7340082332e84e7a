SELECT series_id, date, metric_name, value
FROM {{stg_macro}}
WHERE date <= DATE '2024-06-30'
QUALIFY date = max(date) OVER (PARTITION BY series_id)
