WITH prices AS {{unambiguous_prices}}
SELECT p.date, p.ticker, p.close, count(*) AS payment_count, sum(d.dividends) AS trailing_dividends,
       sum(d.dividends) / nullif(p.close, 0) * 100 AS yield_pct
FROM prices p
JOIN prices d ON d.ticker = p.ticker AND d.dividends > 0 AND d.date BETWEEN p.date - 364 AND p.date
GROUP BY p.date, p.ticker, p.close
