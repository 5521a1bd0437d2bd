-- The stacks that two technologies share.
-- uses: raw_to_core
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY technology) AS vacancies
    FROM (SELECT source, link, unnest(stack) AS technology FROM raw_to_core)
)
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS together,
       a.vacancies AS count_a, b.vacancies AS count_b,
       together * (SELECT count(*) FROM raw_to_core WHERE stack != []) / (count_a * count_b) AS lift
FROM mentions a JOIN mentions b USING (source, link)
WHERE a.technology < b.technology
GROUP BY technology_a, technology_b, count_a, count_b
