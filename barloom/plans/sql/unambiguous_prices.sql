-- Staged bars whose date and ticker occur once.
SELECT * FROM {{stg_prices}} QUALIFY count(*) OVER (PARTITION BY date, ticker) = 1
