WITH checks AS (
    SELECT 'raw_prices' AS suite_name, * FROM {{suite_raw_prices}}
    UNION ALL SELECT 'fct_daily_returns', * FROM {{suite_daily_returns}}
    UNION ALL SELECT 'fct_volatility', * FROM {{suite_volatility}}
)
SELECT suite_name, count(*) AS check_count, count(*) FILTER (NOT success) AS failed_count,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT success), '')
           AS failed_checks,
       bool_and(success) AS success
FROM checks
GROUP BY suite_name
