-- All subsets of all stacks, counted, and kept where they are common in their direction.
-- uses: raw_to_core
WITH RECURSIVE subsets AS (
    SELECT direction, stack, count(*) OVER (PARTITION BY direction) AS total, []::TEXT[] AS chosen
    FROM raw_to_core
    WHERE stack != []
    UNION ALL
    SELECT direction, stack, total, list_append(chosen, technology)
    FROM (SELECT *, unnest(stack) AS technology FROM subsets)
    WHERE chosen = [] OR technology > chosen[-1]
)
SELECT direction, array_to_string(chosen, ', ') AS technologies, len(chosen)::INT AS size,
       count(*) AS vacancies, count(*) / total AS support
FROM subsets
GROUP BY direction, chosen, total
HAVING size >= 2 AND vacancies >= 3 AND vacancies * 50 >= total
