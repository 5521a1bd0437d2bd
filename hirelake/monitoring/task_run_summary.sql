-- The counts and the outcome of each run.
-- uses: parse_task_logs
SELECT run_id, source, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       sum(if(regexp_full_match(message, 'cards: \d{1,9}'), message[8:]::BIGINT, 0))::BIGINT
           AS cards,
       arg_max(message[13:], line_id)
           FILTER (regexp_full_match(message, 'rows saved: \d{1,9}'))::BIGINT AS rows_saved,
       count(*) FILTER (level = 'ERROR') AS errors,
       CASE WHEN bool_or(message LIKE 'task failed%') THEN 'failed'
            WHEN NOT bool_or(message = 'task finished') THEN 'unfinished'
            WHEN errors > 0 THEN 'degraded'
            ELSE 'ok' END AS outcome
FROM parse_task_logs
GROUP BY run_id, source
