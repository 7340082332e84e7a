-- The six indicators on every date on which one of them has a value in `macro`.
WITH days AS (
    SELECT date,
           max(value) FILTER (series_id = 'FEDFUNDS') AS fed_funds_rate,
           max(value) FILTER (series_id = 'CPIAUCSL') AS cpi,
           max(value) FILTER (series_id = 'T10Y2Y') AS yield_curve_spread,
           max(value) FILTER (series_id = 'UNRATE') AS unemployment_rate,
           max(value) FILTER (series_id = 'GDP') AS gdp,
           max(value) FILTER (series_id = 'DGS10') AS treasury_10y_yield
    FROM macro
    GROUP BY date
)
SELECT date, last_value(COLUMNS(* EXCLUDE (date)) IGNORE NULLS) OVER (ORDER BY date)
FROM days
