-- Each technology's vacancies per posting month, against the month before.
-- uses: raw_to_core
WITH dated AS (
    SELECT date_trunc('month', date_created)::DATE AS month, stack
    FROM raw_to_core
    WHERE date_created IS NOT NULL
), tried AS (
    SELECT *, unnest((SELECT list_distinct(flatten(list(stack))) FROM dated)) AS technology
    FROM dated
), demand AS (
    SELECT month, technology, count(*) FILTER (contains(stack, technology)) AS vacancies,
           vacancies / count(*) AS share
    FROM tried
    GROUP BY month, technology
)
SELECT d.*, p.share AS previous_share, d.vacancies - p.vacancies AS change
FROM demand d
LEFT JOIN demand p ON p.technology = d.technology AND p.month = d.month - INTERVAL 1 MONTH
