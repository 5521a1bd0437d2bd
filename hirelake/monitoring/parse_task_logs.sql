-- The head lines, each with the lines that follow it in its run.
WITH matched AS (
    SELECT DISTINCT *, regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([^ ]+) - ([A-Z]+) - (.*)',
        ['clock', 'logger', 'level', 'message']
    ) AS part
    FROM task_logs
), split AS (
    SELECT *, try_strptime(part.clock, '%Y-%m-%d %H:%M:%S,%g') AS logged_at FROM matched
), attached AS (
    SELECT *, max(line_id) FILTER (logged_at IS NOT NULL)
                  OVER (PARTITION BY run_id ORDER BY line_id) AS head_id
    FROM split
)
SELECT line_id, run_id, source, logged_at, part.logger, part.level, part.message,
       (SELECT string_agg(a.line, chr(10) ORDER BY a.line_id) FROM attached a
        WHERE a.head_id = split.line_id AND a.logged_at IS NULL) AS extra
FROM split
WHERE logged_at IS NOT NULL
