SELECT date_trunc('hour', extracted_at) AS hour_start, count(*) AS bar_count,
       count(*) - count(date) AS bad_dates,
       count(*) FILTER (list_count([open, high, low, close, volume]) < 5) AS null_values,
       count(*) FILTER (high < low) AS high_below_low,
       count(*) FILTER (close <= 0) AS non_positive_close,
       count(*) FILTER (volume < 0) AS negative_volume
FROM {{dated_bars}}
GROUP BY hour_start
