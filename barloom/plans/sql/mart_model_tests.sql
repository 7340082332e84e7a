WITH totals AS (
    SELECT 'fct_daily_returns' AS model_name, count(*) AS element_count, MAP {
        'unique_key': count(DISTINCT (date, ticker)) FILTER (repeats > 1),
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_close': count(*) - count(close),
        'not_null_prev_close': count(*) - count(prev_close),
        'not_null_daily_return': count(*) - count(daily_return),
        'not_null_daily_return_pct': count(*) - count(daily_return_pct),
        'not_null_volume': count(*) - count(volume),
        'known_ticker': count(*) FILTER (ticker NOT IN (SELECT ticker FROM instruments))
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker) AS repeats FROM {{fct_daily_returns}})
    UNION ALL
    SELECT 'fct_volatility' AS model_name, count(*) AS element_count, MAP {
        'unique_key': count(DISTINCT (date, ticker)) FILTER (repeats > 1),
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_volatility_30d_annualized_pct': count(*) - count(volatility_30d_annualized_pct),
        'not_null_volatility_30d_daily_pct': count(*) - count(volatility_30d_daily_pct),
        'not_null_obs_count': count(*) - count(obs_count),
        'known_ticker': count(*) FILTER (ticker NOT IN (SELECT ticker FROM instruments))
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker) AS repeats FROM {{fct_volatility}})
    UNION ALL
    SELECT 'fct_correlations' AS model_name, count(*) AS element_count, MAP {
        'unique_key': count(DISTINCT (date, ticker_a, ticker_b)) FILTER (repeats > 1),
        'not_null_date': count(*) - count(date),
        'not_null_ticker_a': count(*) - count(ticker_a),
        'not_null_ticker_b': count(*) - count(ticker_b),
        'not_null_correlation_30d': count(*) - count(correlation_30d),
        'not_null_obs_count': count(*) - count(obs_count)
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker_a, ticker_b) AS repeats FROM {{fct_correlations}})
    UNION ALL
    SELECT 'fct_macro_overlay' AS model_name, count(*) AS element_count, MAP {
        'unique_key': count(DISTINCT (date, ticker)) FILTER (repeats > 1),
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_close': count(*) - count(close),
        'not_null_daily_return': count(*) - count(daily_return),
        'not_null_daily_return_pct': count(*) - count(daily_return_pct)
    } AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker) AS repeats FROM {{fct_macro_overlay}})
)
SELECT * FROM {{check_rows}}
