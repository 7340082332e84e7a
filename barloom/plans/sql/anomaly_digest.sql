SELECT count(*) AS event_count,
       'Price anomaly detected (' || count(*) || ' event(s)):' || chr(10)
           || string_agg(line, chr(10) ORDER BY alert_no) AS message
FROM {{anomaly_lines}}
HAVING count(*) > 0
