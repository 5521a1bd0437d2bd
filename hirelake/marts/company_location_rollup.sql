-- The current rows counted at four depths.
-- uses: current_rows
SELECT depth,
       source,
       if(depth >= 2, coalesce(nullif(trim(company, ' '), ''), 'unknown'), 'all') AS company,
       if(depth >= 3, coalesce(nullif(trim(location, ' '), ''), 'unknown'), 'all') AS location,
       count(*) AS vacancies,
       count(*) FILTER (status = 'existing') AS open_vacancies
FROM (SELECT *, unnest([1, 2, 3]) AS depth FROM current_rows)
GROUP BY ALL
UNION ALL
SELECT 0, 'all', 'all', 'all', count(*), count(*) FILTER (status = 'existing') FROM current_rows
