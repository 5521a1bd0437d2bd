-- The core rows counted by each of seven columns.
-- uses: raw_to_core
WITH grouped AS (
    SELECT status, date_closed - date_created AS days,
           unnest(['source', 'company', 'location', 'level', 'direction', 'status', 'month'])
               AS mart,
           unnest([source, company, location, level, direction, status,
                   strftime(date_created, '%Y-%m')]) AS stored
    FROM raw_to_core
)
SELECT mart, coalesce(stored, 'unknown') AS value, count(*) AS vacancies,
       count(*) FILTER (status = 'existing') AS open_vacancies,
       count(*) FILTER (status = 'closed') AS closed_vacancies,
       avg(days) FILTER (status = 'closed' AND days >= 0) AS avg_days_open
FROM grouped
GROUP BY ALL
