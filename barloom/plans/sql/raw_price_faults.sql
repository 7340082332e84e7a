-- Every stored price row with a map from each check to whether the row fails it.
SELECT *, MAP {
    'not_null_date': date IS NULL, 'not_null_ticker': ticker IS NULL,
    'not_null_open': open IS NULL, 'not_null_high': high IS NULL, 'not_null_low': low IS NULL,
    'not_null_close': close IS NULL, 'not_null_volume': volume IS NULL,
    'known_ticker': ticker NOT IN (SELECT ticker FROM instruments),
    'positive_close': close <= 0, 'positive_open': open <= 0, 'non_negative_volume': volume < 0,
    'high_not_below_low': high < low, 'no_future_date': date > DATE '2024-09-28'
} AS faults
FROM {{finite_prices}}
