-- One message line per anomaly.
SELECT alert_no, format('  {} on {}: {}% (close={}, prev={})', ticker, date::VARCHAR,
                        return_pct::VARCHAR::DECIMAL(38, 2)::VARCHAR,
                        close::VARCHAR::DECIMAL(38, 2)::VARCHAR,
                        prev_close::VARCHAR::DECIMAL(38, 2)::VARCHAR) AS line
FROM {{price_anomalies}}
