SELECT date, ticker, count(*) OVER so_far AS obs_count,
       sqrt(252 * list_reduce(list(daily_return ** 2) OVER so_far,
                              lambda variance, square: 0.94 * variance + 0.06 * square)) * 100
           AS ewma_annualized_pct
FROM {{usable_returns}}
WINDOW so_far AS (PARTITION BY ticker ORDER BY date)
