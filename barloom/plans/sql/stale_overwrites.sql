WITH versions AS (
    FROM {{accepted_bars}}
    UNION ALL BY NAME
    SELECT *, '1d' AS bar_interval FROM {{finite_prices}}
), kept AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY bar_id DESC NULLS LAST) = 1
)
SELECT date, ticker, bar_interval, s.bar_id AS stored_bar_id, s.close AS stored_close,
       s.extracted_at AS stored_extracted_at, f.bar_id AS freshest_bar_id,
       f.close AS freshest_close, f.extracted_at AS freshest_extracted_at
FROM kept s
JOIN versions f USING (date, ticker, bar_interval)
WHERE bar_interval = '1d' OR replace(s.bar_time, ' ', 'T') = replace(f.bar_time, ' ', 'T')
QUALIFY row_number() OVER (
            PARTITION BY date, ticker
            ORDER BY f.extracted_at DESC NULLS LAST, f.bar_id DESC NULLS LAST) = 1
    AND (s.open, s.high, s.low, s.close, s.volume)
        IS DISTINCT FROM (f.open, f.high, f.low, f.close, f.volume)
