SELECT * REPLACE (value::VARCHAR::DECIMAL(18, 6)::DOUBLE AS value)
FROM raw_macro m
WHERE isfinite(m.value)
