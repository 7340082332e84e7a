SELECT f.extracted_at::DATE AS run_date, f.ticker, fetch_id,
       concat_ws('/', 'prices', f.ticker, strftime(f.extracted_at, '%Y/%m/%d'), f.ticker || '.parquet')
           AS landing_key,
       bar_count AS row_count
FROM price_fetches f
JOIN {{ohlcv_gate}} USING (fetch_id)
WHERE verdict = 'ok'
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, f.ticker)
