SELECT *
FROM {{accepted_observations}}
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-09-30'
