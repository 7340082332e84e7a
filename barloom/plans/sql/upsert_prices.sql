WITH latest AS (
    SELECT *, coalesce(first(dividends) OVER arrivals, 0) AS first_dividends,
           coalesce(first(stock_splits) OVER arrivals, 0) AS first_splits
    FROM {{dated_bars}}
    WHERE date IS NOT NULL AND length(ticker) <= 20
    WINDOW arrivals AS (PARTITION BY date, ticker ORDER BY bar_id)
    QUALIFY lead(bar_id) OVER arrivals IS NULL
)
SELECT b.date, b.ticker, b.open, b.high, b.low, b.close, b.volume,
       if(s.date IS NULL, first_dividends, s.dividends) AS dividends,
       if(s.date IS NULL, first_splits, s.stock_splits) AS stock_splits,
       b.extracted_at,
       CASE WHEN s.date IS NULL THEN 'inserted'
            WHEN (b.open, b.high, b.low, b.close, b.volume)
                 IS NOT DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM latest b
LEFT JOIN {{finite_prices}} s ON s.date = b.date AND s.ticker = b.ticker
