WITH recent AS (
    FROM {{current_closes}} QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 30
)
SELECT ticker, max(date) AS date, arg_max(close, date) AS close, count(price_move) AS obs_count,
       if(obs_count = 30, stddev_samp(price_move) * sqrt(252) * 100, NULL)
           AS volatility_30d_annualized_pct
FROM recent
GROUP BY ticker
