WITH totals AS (
    SELECT count(*) AS element_count, MAP {
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_open': count(*) - count(open),
        'not_null_high': count(*) - count(high),
        'not_null_low': count(*) - count(low),
        'not_null_close': count(*) - count(close),
        'not_null_volume': count(*) - count(volume),
        'known_ticker': count(*) FILTER (faults['known_ticker']),
        'positive_close': count(*) FILTER (close <= 0),
        'positive_open': count(*) FILTER (open <= 0),
        'non_negative_volume': count(*) FILTER (volume < 0),
        'high_not_below_low': count(*) FILTER (high < low),
        'no_future_date': count(*) FILTER (faults['no_future_date'])
    } AS failures
    FROM {{raw_price_faults}}
)
SELECT * FROM {{check_rows}}
