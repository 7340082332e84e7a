SELECT date, ticker,
       coalesce(product(if(stock_splits > 0, stock_splits, 1)) OVER (
           PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
           AS split_factor,
       open / split_factor AS open, high / split_factor AS high, low / split_factor AS low,
       close / split_factor AS close, volume * split_factor AS volume
FROM {{unambiguous_prices}}
