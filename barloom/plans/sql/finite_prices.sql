-- The stored prices with NaN and the infinities as null.
SELECT date, ticker,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       volume,
       if(isfinite(dividends), dividends, NULL) AS dividends,
       if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits,
       extracted_at
FROM raw_prices
