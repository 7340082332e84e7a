-- Each pair's greatest correlation on its latest date.
SELECT ticker_a, ticker_b, max(correlation_30d) AS correlation
FROM (FROM {{fct_correlations}} QUALIFY date = max(date) OVER (PARTITION BY ticker_a, ticker_b))
GROUP BY ticker_a, ticker_b
HAVING correlation IS NOT NULL
