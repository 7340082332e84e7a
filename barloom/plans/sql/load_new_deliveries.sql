WITH deliveries AS (
    SELECT *, CASE WHEN extracted_at::DATE <= DATE '2024-12-06' THEN 1
                   WHEN extracted_at::DATE <= DATE '2024-12-07' THEN 2 END AS taken_by
    FROM (
        SELECT 'prices' AS feed, fetch_id AS id, extracted_at, verdict
        FROM price_fetches JOIN {{ohlcv_gate}} USING (fetch_id)
        UNION ALL
        SELECT 'macro', payload_id, extracted_at, verdict
        FROM macro_payloads p JOIN {{macro_payload_gate}} USING (payload_id)
        WHERE p.series_id IN (SELECT series_id FROM macro_series)
    )
), versions AS (
    SELECT feed, date, symbol, measure, taken_by, arrival
    FROM (
        SELECT 'prices' AS feed, fetch_id AS id, date, ticker AS symbol, close AS measure,
               [bar_id] AS arrival
        FROM {{extract_prices_bulk}}
        UNION ALL
        SELECT 'macro', payload_id, date, series_id, value, [payload_id, entry_no]
        FROM {{labelled_observations}}
    ) JOIN deliveries USING (feed, id)
    UNION ALL SELECT 'prices', date, ticker, close, 0, NULL FROM raw_prices
    UNION ALL SELECT 'macro', date, series_id, value, 0, NULL FROM raw_macro
), starts AS (
    FROM (VALUES (1), (2), (3)) n(start_no), (VALUES ('prices'), ('macro')) f(feed)
), tables AS (
    SELECT start_no, feed, measure, taken_by, min(taken_by) OVER key AS inserted_by
    FROM starts JOIN versions USING (feed)
    WHERE taken_by <= start_no
    WINDOW key AS (PARTITION BY start_no, feed, date, symbol)
    QUALIFY row_number() OVER (key ORDER BY taken_by DESC, arrival DESC) = 1
), gated AS (
    SELECT taken_by AS start_no, feed, count(*) AS taken, count(*) FILTER (verdict <> 'ok') AS rejected
    FROM deliveries
    GROUP BY ALL
)
SELECT start_no, feed, coalesce(taken, 0) AS taken_count, coalesce(rejected, 0) AS rejected_count,
       count(*) FILTER (inserted_by = start_no) AS inserted_keys,
       count(*) FILTER (taken_by = start_no AND inserted_by < start_no) AS matched_keys,
       count(taken_by) AS table_rows,
       coalesce(sum(abs(measure)) FILTER (isfinite(measure)), 0) AS measure_sum
FROM starts LEFT JOIN gated USING (start_no, feed) LEFT JOIN tables USING (start_no, feed)
GROUP BY start_no, feed, taken, rejected
