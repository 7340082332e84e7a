-- The ratio is rounded in whole millionths, since DuckDB divides decimals as doubles.
WITH steps AS (
    SELECT *, lag(close) OVER (
                  PARTITION BY ticker
                  ORDER BY date, close, volume NULLS FIRST, extracted_at NULLS FIRST) AS prev_close
    FROM {{stg_prices}}
    QUALIFY prev_close IS NOT NULL
), millionths AS (
    SELECT *, nullif(round(prev_close * 1e6)::HUGEINT, 0) AS base,
           round(close * 1e6)::HUGEINT - base AS change
    FROM steps
)
SELECT date, ticker, close, prev_close,
       (sign(change) * ((2 * abs(change) * 100000000 + base) // (2 * base)))::DOUBLE / 1e8
           AS daily_return,
       (sign(change) * ((2 * abs(change) * 1000000 + base) // (2 * base)))::DOUBLE / 1e4
           AS daily_return_pct,
       volume, extracted_at
FROM millionths
