-- The bars of passing fetches, with their fetch's interval.
SELECT b.*, f.bar_interval
FROM {{dated_bars}} b
JOIN price_fetches f USING (fetch_id)
WHERE fetch_id IN (SELECT fetch_id FROM {{ohlcv_gate}} WHERE verdict = 'ok')
