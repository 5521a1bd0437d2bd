-- The sliding hours with at least three errors that are over a fifth of their entries.
-- uses: parse_task_logs
SELECT source, time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(back) AS window_start,
       count(*) AS entries, count(*) FILTER (level = 'ERROR') AS errors
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM parse_task_logs)
GROUP BY ALL
HAVING errors >= 3 AND errors * 5 > entries
