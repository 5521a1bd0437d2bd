-- The runs without an end whose last entry is over an hour older than the newest of all.
-- uses: parse_task_logs
SELECT run_id, source, min(logged_at) AS started_at, max(logged_at) AS last_heard_at,
       arg_max(message, line_id) AS last_message
FROM parse_task_logs
GROUP BY run_id, source
HAVING NOT bool_or(message = 'task finished' OR message LIKE 'task failed%')
   AND last_heard_at < (SELECT max(logged_at) - INTERVAL 1 HOUR FROM parse_task_logs)
