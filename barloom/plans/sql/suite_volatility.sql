WITH totals AS (
    SELECT count(*) AS element_count, MAP {
        'not_null_date': count(*) - count(date),
        'not_null_ticker': count(*) - count(ticker),
        'not_null_volatility_30d_annualized_pct': count(*) - count(volatility_30d_annualized_pct),
        'not_null_obs_count': count(*) - count(obs_count),
        'positive_volatility': count(*) FILTER (volatility_30d_annualized_pct <= 0),
        'full_window': count(*) FILTER (obs_count <> 30)
    } AS failures
    FROM {{fct_volatility}}
)
SELECT * FROM {{check_rows}}
