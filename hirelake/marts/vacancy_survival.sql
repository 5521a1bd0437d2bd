-- The Kaplan-Meier estimate of the time that vacancies stay open, per level.
-- uses: raw_to_core
WITH durations AS (
    SELECT level, status,
           if(status = 'closed', date_closed, (SELECT max(date_of_download) FROM raw_vacancies))
               - date_created AS days
    FROM raw_to_core
), closings AS (
    SELECT level, days, count(*) AS closed
    FROM durations
    WHERE status = 'closed' AND days >= 0
    GROUP BY ALL
), risks AS (
    SELECT c.*, count(*) AS at_risk
    FROM closings c JOIN durations d ON d.level = c.level AND d.days >= c.days
    GROUP BY ALL
)
SELECT level, days::INT AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY level ORDER BY days) AS survival
FROM risks
