WITH macro AS {{ingest_macro}}
SELECT c.date, ticker, close, m.* EXCLUDE (date)
FROM {{current_closes}} c
ASOF LEFT JOIN {{indicator_days}} m ON c.date >= m.date
