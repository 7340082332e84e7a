WITH starts AS (
    FROM {{accepted_bars}}
    WHERE bar_interval = '1d'
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM
            lag((open, high, low, close, volume)) OVER (PARTITION BY date, ticker ORDER BY bar_id)
)
SELECT date, ticker, (row_number() OVER arrivals)::INT AS version_no, open, high, low, close, volume,
       bar_id AS from_bar_id, lead(bar_id) OVER arrivals AS to_bar_id
FROM starts
WINDOW arrivals AS (PARTITION BY date, ticker ORDER BY bar_id)
