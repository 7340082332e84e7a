SELECT date, ticker, open, high, low, close, volume,
       array_to_string(list_sort([name FOR name IN map_keys(faults) IF faults[name]]), ',')
           AS failed_checks
FROM {{raw_price_faults}}
WHERE failed_checks <> ''
