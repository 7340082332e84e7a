-- Each delivered bar once, with its session date and only finite numbers.
SELECT DISTINCT bar_id, fetch_id,
       try_cast(regexp_extract(bar_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
       ticker, bar_time,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       volume,
       if(isfinite(dividends), dividends, NULL) AS dividends,
       if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits,
       extracted_at
FROM delivered_bars
