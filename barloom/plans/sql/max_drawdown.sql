WITH path AS (
    SELECT date, ticker, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM {{unambiguous_prices}}
    WHERE close > 0
), troughs AS (
    FROM path QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close / peak - 1, date) = 1
)
SELECT t.ticker, t.close / t.peak - 1 AS max_drawdown,
       min(p.date) FILTER (p.close = t.peak) AS peak_date,
       min(p.date) FILTER (p.date = t.date) AS trough_date,
       min(p.date) FILTER (p.date > t.date AND p.close >= t.peak) AS recovery_date
FROM troughs t
LEFT JOIN path p ON p.ticker = if(t.close < t.peak, t.ticker, NULL)
GROUP BY t.ticker, t.close, t.peak
