SELECT * EXCLUDE (bar_id, fetch_id)
FROM {{extract_prices_bulk}}
WHERE ticker = 'MAINCOIN-USD'
  AND fetch_id IN (SELECT fetch_id FROM price_fetches WHERE bar_interval = '1d')
  AND date > DATE '2024-11-07' AND date <= DATE '2024-12-07'
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY date)
