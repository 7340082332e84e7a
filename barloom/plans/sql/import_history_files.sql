WITH files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM history_files
), records AS (
    SELECT file_id, ticker, extracted_at, string_split(lines[1], ',') AS header,
           generate_subscripts(lines[2:], 1)::INT AS line_no,
           string_split(unnest(lines[2:]), ',') AS fields
    FROM files
), numbers AS (
    SELECT *, [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
               FOR field IN fields] AS numbers
    FROM records
), bars AS (
    SELECT file_id, line_no,
           try_cast(regexp_extract(
               fields[coalesce(list_position(header, 'Date'), list_position(header, 'Datetime'))],
               '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
           ticker,
           numbers[list_position(header, 'Open')] AS open,
           numbers[list_position(header, 'High')] AS high,
           numbers[list_position(header, 'Low')] AS low,
           numbers[list_position(header, 'Close')] AS close,
           try_cast(regexp_extract(fields[list_position(header, 'Volume')], '^[+-]?\d+$') AS BIGINT)
               AS volume,
           coalesce(numbers[list_position(header, 'Dividends')], 0) AS dividends,
           coalesce(numbers[list_position(header, 'Stock Splits')], 0) AS stock_splits,
           extracted_at,
           len(fields) = len(header)
               AND list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume']) AS complete
    FROM numbers
)
SELECT * EXCLUDE (complete)
FROM bars
WHERE file_id NOT IN (
    SELECT file_id FROM bars WHERE NOT complete OR date IS NULL OR high < low OR close <= 0)
