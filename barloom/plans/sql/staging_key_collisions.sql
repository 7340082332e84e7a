SELECT date, left(upper(trim(p.ticker, ' ')), 20) AS ticker, count(*) AS row_count,
       string_agg(p.ticker, '|' ORDER BY p.ticker) AS spellings,
       min(close)::VARCHAR::DECIMAL(18, 6)::DOUBLE AS min_close,
       max(close)::VARCHAR::DECIMAL(18, 6)::DOUBLE AS max_close
FROM {{finite_prices}} p
WHERE close > 0 AND high >= low
GROUP BY 1, 2
HAVING count(*) > 1
