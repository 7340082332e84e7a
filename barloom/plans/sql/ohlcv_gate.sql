SELECT f.fetch_id, f.ticker, count(b.bar_id) AS bar_count,
       CASE WHEN count(b.bar_id) = 0 THEN 'empty'
            WHEN bool_or(b.date IS NULL) THEN 'bad_date'
            WHEN list_has_all(f.column_names, ['Open', 'High', 'Low', 'Close', 'Volume']) IS NOT TRUE
                THEN 'missing_columns'
            WHEN bool_or(b.high < b.low) THEN 'high_below_low'
            WHEN bool_or(b.close <= 0) THEN 'non_positive_close'
            WHEN length(f.ticker) > 20 THEN 'long_ticker'
            ELSE 'ok' END AS verdict
FROM price_fetches f
LEFT JOIN {{dated_bars}} b USING (fetch_id)
GROUP BY f.fetch_id, f.ticker, f.column_names
