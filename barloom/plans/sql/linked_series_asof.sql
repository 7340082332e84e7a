SELECT p.date, p.ticker, p.close, p.series_id, m.date AS observation_date, m.value,
       (p.date - m.date)::INT AS age_days
FROM (FROM {{unambiguous_prices}} LEFT JOIN instruments USING (ticker)) p
ASOF LEFT JOIN {{stg_macro}} m ON m.series_id = p.series_id AND p.date >= m.date
