-- The values of passing payloads, whatever their date or series.
SELECT payload_id, entry_no, date, value, series_id, extracted_at
FROM {{payload_entries}}
WHERE NOT missing
  AND payload_id IN (SELECT payload_id FROM {{macro_payload_gate}} WHERE verdict = 'ok')
