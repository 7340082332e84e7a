WITH levels AS (
    SELECT date, ticker, volatility_30d_annualized_pct AS level
    FROM {{fct_volatility}}
    QUALIFY count(*) OVER (PARTITION BY date, ticker) = 1 AND level IS NOT NULL
), placed AS (
    SELECT *, rank() OVER (PARTITION BY date ORDER BY level) - 1 AS below,
           count(*) OVER (PARTITION BY date) - 1 AS others,
           list(level) OVER (
               PARTITION BY ticker ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS past
    FROM levels
)
SELECT date, ticker, level AS volatility_30d_annualized_pct,
       below / nullif(others, 0) AS market_percentile,
       len([earlier FOR earlier IN past IF earlier < level]) / nullif(len(past), 0) AS own_percentile
FROM placed
