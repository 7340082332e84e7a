-- Each ticker's returns on the 30 weekdays from 2024-08-19, with their mean taken off.
WITH present AS (
    SELECT ticker, map(list(date - DATE '2024-08-19'), list(daily_return)) AS by_day
    FROM {{usable_returns}}
    WHERE date BETWEEN DATE '2024-08-19' AND DATE '2024-09-27' AND isodow(date) < 6
    GROUP BY ticker
    HAVING count(*) >= 25
), filled AS (
    SELECT ticker, [coalesce(by_day[day], 0) FOR day IN range(40) IF day % 7 < 5] AS returns
    FROM present
)
SELECT ticker, [value - list_avg(returns) FOR value IN returns] AS vector
FROM filled
WHERE list_min(returns) < list_max(returns)
