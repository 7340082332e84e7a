WITH totals AS (
    SELECT 'stg_prices' AS model_name, count(*) AS element_count, MAP {
        'unique_key': count(DISTINCT (date, ticker)) FILTER (repeats > 1),
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_open': count(*) - count(open),
        'not_null_high': count(*) - count(high),
        'not_null_low': count(*) - count(low),
        'not_null_close': count(*) - count(close),
        'not_null_volume': count(*) - count(volume),
        'known_ticker': count(*) FILTER (ticker NOT IN (SELECT ticker FROM instruments))
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker) AS repeats FROM {{stg_prices}})
    UNION ALL
    SELECT 'stg_macro' AS model_name, count(*) AS element_count, MAP {
        'unique_key': count(DISTINCT (date, series_id)) FILTER (repeats > 1),
        'not_null_date': count(*) - count(date),
        'not_null_series_id': count(*) - count(series_id),
        'not_null_metric_name': count(*) - count(metric_name),
        'not_null_value': count(*) - count(value),
        'known_series': count(*) FILTER (series_id NOT IN (SELECT series_id FROM macro_series))
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY date, series_id) AS repeats FROM {{stg_macro}})
)
SELECT * FROM {{check_rows}}
