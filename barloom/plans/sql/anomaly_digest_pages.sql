SELECT (alert_no + 48) // 49 AS page_no, count(*) AS event_count,
       format('Price anomaly detected ({} event(s)), page {} of {}:',
              total, (min(alert_no) + 48) // 49, (total + 48) // 49)
           || chr(10) || string_agg(line, chr(10) ORDER BY alert_no) AS message
FROM (SELECT *, count(*) OVER () AS total FROM {{anomaly_lines}})
GROUP BY page_no, total
