SELECT date, dividends AS dividend, ticker, extracted_at
FROM (FROM {{finite_prices}} UNION ALL BY NAME FROM {{dated_bars}})
WHERE dividends <> 0 AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY bar_id DESC NULLS LAST) = 1
