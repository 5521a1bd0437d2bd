-- Salary figures per direction and level, with subtotals.
-- uses: raw_to_core
SELECT coalesce(c.direction, 'all') AS direction, coalesce(c.level, 'all') AS level,
       count(*) AS vacancies, count(salary) AS with_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS avg_salary, median(salary::DOUBLE) AS median_salary
FROM raw_to_core c
GROUP BY CUBE (c.direction, c.level)
