WITH actions AS (
    SELECT date, left(upper(trim(ticker, ' ')), 20) AS ticker,
           coalesce(max(dividends) FILTER (dividends > 0), 0) AS dividend,
           coalesce(max(stock_splits) FILTER (stock_splits > 0), 1) AS split
    FROM {{finite_prices}}
    GROUP BY 1, 2
), closes AS (
    SELECT date, ticker, close, lag(date) OVER history AS prev_date,
           lag(close) OVER history AS prev_close
    FROM {{unambiguous_prices}}
    WHERE close > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
), held AS (
    SELECT c.*, a.date AS day, a.dividend,
           product(a.split) OVER (PARTITION BY c.ticker, c.date ORDER BY a.date) AS shares
    FROM closes c
    JOIN actions a ON a.ticker = c.ticker AND a.date > c.prev_date AND a.date <= c.date
), steps AS (
    SELECT date, ticker, close / prev_close - 1 AS price_return,
           (close * arg_max(shares, day) + sum(shares * dividend)) / prev_close - 1 AS total_return
    FROM held
    GROUP BY date, ticker, close, prev_close
)
SELECT *, product(1 + total_return) OVER (PARTITION BY ticker ORDER BY date) AS growth
FROM steps
