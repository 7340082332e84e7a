SELECT DISTINCT failure_id, dag_id, task_id, run_id, failed_at,
       concat_ws(chr(10) || '  ', 'Task failed', 'DAG: ' || dag_id, 'Task: ' || task_id,
                 'Run: ' || run_id, 'Error: ' || coalesce(error_text, 'unknown error')) AS message
FROM task_failures
WHERE try_number >= 4
