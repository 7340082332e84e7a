SELECT * FROM {{alert_outbox}} WHERE kind = 'task'
