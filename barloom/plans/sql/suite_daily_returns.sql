WITH totals AS (
    SELECT count(*) AS element_count, MAP {
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_close': count(*) - count(close),
        'not_null_prev_close': count(*) - count(prev_close),
        'not_null_daily_return': count(*) - count(daily_return),
        'not_null_daily_return_pct': count(*) - count(daily_return_pct),
        'not_null_volume': count(*) - count(volume),
        'known_ticker': count(*) FILTER (ticker NOT IN (SELECT ticker FROM instruments)),
        'positive_close': count(*) FILTER (close <= 0),
        'return_in_range': count(*) FILTER (abs(daily_return) > 1),
        'not_empty': (count(*) = 0)::BIGINT
    } AS failures
    FROM {{fct_daily_returns}}
)
SELECT * FROM {{check_rows}}
