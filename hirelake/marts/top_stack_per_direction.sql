-- The ten commonest technologies among the open vacancies of each direction and level.
-- uses: raw_to_core
WITH open_rows AS (
    SELECT *, count(*) OVER (PARTITION BY direction, level) AS total
    FROM raw_to_core
    WHERE status = 'existing'
), counts AS (
    SELECT direction, level, technology, total, count(*) AS vacancies
    FROM (SELECT *, unnest(stack) AS technology FROM open_rows)
    GROUP BY ALL
)
SELECT direction, level,
       (row_number() OVER (PARTITION BY direction, level ORDER BY vacancies DESC, technology))::INT
           AS rank,
       technology, vacancies, vacancies / total AS share
FROM counts
QUALIFY rank <= 10
