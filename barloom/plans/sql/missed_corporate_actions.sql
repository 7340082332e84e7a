WITH reports AS (
    SELECT date, ticker, unnest(['dividends', 'stock_splits']) AS action_name,
           coalesce(unnest([s.dividends, s.stock_splits]), 0) AS stored_value,
           unnest([b.dividends, b.stock_splits]) AS delivered_value, bar_id
    FROM {{accepted_bars}} b
    JOIN {{ingest_prices}} s USING (date, ticker)
    WHERE bar_interval = '1d'
)
SELECT *
FROM reports
WHERE delivered_value IS NOT NULL
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY date, ticker, action_name)
    AND stored_value <> delivered_value
