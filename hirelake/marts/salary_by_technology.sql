-- The mean salary of each technology, against that of its vacancies' directions and levels.
-- uses: raw_to_core
WITH paid AS (
    SELECT stack, salary, avg(salary) OVER (PARTITION BY direction, level) AS usual
    FROM raw_to_core
    WHERE salary BETWEEN 10000 AND 5000000
)
SELECT technology, count(*) AS vacancies, avg(salary) AS avg_salary, avg(usual) AS peer_salary,
       avg_salary / peer_salary AS premium
FROM (SELECT unnest(stack) AS technology, salary, usual FROM paid)
GROUP BY technology
