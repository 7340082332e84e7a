-- Non-null returns whose date and ticker occur once.
SELECT *
FROM {{fct_daily_returns}}
QUALIFY count(*) OVER (PARTITION BY date, ticker) = 1 AND daily_return IS NOT NULL
