WITH stored AS (
    SELECT left(upper(trim(ticker, ' ')), 20) AS ticker, count(*) AS raw_rows,
           count(*) FILTER ((close > 0) IS NOT TRUE) AS bad_close_rows,
           count(*) FILTER (close > 0 AND (high >= low) IS NOT TRUE) AS bad_range_rows
    FROM {{finite_prices}}
    GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM {{stg_prices}} m WHERE m.ticker = s.ticker) AS staged_rows,
       (SELECT count(*) FROM {{fct_daily_returns}} m WHERE m.ticker = s.ticker) AS return_rows,
       (SELECT count(*) FROM {{fct_volatility}} m WHERE m.ticker = s.ticker) AS volatility_rows
FROM stored s
