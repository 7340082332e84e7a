-- Going through text rounds the shortest decimal form of a double, not its binary value.
SELECT date, left(upper(trim(ticker, ' ')), 20) AS ticker,
       open::VARCHAR::DECIMAL(18, 6)::DOUBLE AS open,
       high::VARCHAR::DECIMAL(18, 6)::DOUBLE AS high,
       low::VARCHAR::DECIMAL(18, 6)::DOUBLE AS low,
       close::VARCHAR::DECIMAL(18, 6)::DOUBLE AS close,
       volume,
       coalesce(dividends, 0)::VARCHAR::DECIMAL(18, 6)::DOUBLE AS dividends,
       coalesce(stock_splits, 0)::VARCHAR::DECIMAL(18, 6)::DOUBLE AS stock_splits,
       extracted_at
FROM {{finite_prices}} p
WHERE p.close > 0 AND p.high >= p.low
