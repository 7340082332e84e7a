WITH deliveries AS (
    SELECT 'prices' AS feed, f.ticker AS symbol, extracted_at::DATE::VARCHAR AS run, bar_count AS size
    FROM price_fetches f JOIN {{ohlcv_gate}} USING (fetch_id)
    UNION ALL
    SELECT 'macro', p.series_id, extracted_at::DATE::VARCHAR, entry_count
    FROM macro_payloads p JOIN {{macro_payload_gate}} USING (payload_id)
)
SELECT feed,
       CASE WHEN symbol IS NOT NULL THEN 'symbol' WHEN run IS NOT NULL THEN 'run' ELSE 'total' END
           AS grain,
       coalesce(symbol, run, 'all') AS group_name,
       count(*) AS delivery_count, count(*) FILTER (size = 0) AS empty_count,
       sum(size)::BIGINT AS row_count
FROM deliveries
GROUP BY GROUPING SETS ((feed, symbol), (feed, run), (feed))
