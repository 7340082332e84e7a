SELECT date, if(daily_return > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (PARTITION BY date, direction ORDER BY abs(daily_return) DESC, ticker))::INT
           AS rank_no,
       ticker, close, daily_return
FROM {{usable_returns}}
WHERE daily_return <> 0
QUALIFY rank_no <= 10
