WITH models (model_name) AS (
    VALUES ('stg_prices'), ('stg_macro'), ('fct_daily_returns'), ('fct_volatility'),
           ('fct_correlations'), ('fct_macro_overlay')
), measures (model_name, date, measure) AS (
    SELECT 'stg_prices', date, close FROM {{stg_prices}}
    UNION ALL SELECT 'stg_macro', date, value FROM {{stg_macro}}
    UNION ALL SELECT 'fct_daily_returns', date, daily_return FROM {{fct_daily_returns}}
    UNION ALL SELECT 'fct_volatility', date, volatility_30d_annualized_pct FROM {{fct_volatility}}
    UNION ALL SELECT 'fct_correlations', date, correlation_30d FROM {{fct_correlations}}
    UNION ALL SELECT 'fct_macro_overlay', date, treasury_10y_yield FROM {{fct_macro_overlay}}
)
SELECT model_name, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(abs(measure)), 0) AS measure_sum
FROM models
LEFT JOIN measures USING (model_name)
GROUP BY model_name
