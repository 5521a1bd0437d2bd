-- The open vacancies of whose technologies a seeker lacks exactly one.
-- uses: raw_to_core
WITH fits AS (
    SELECT request_id,
           list_filter(v.stack, lambda item: NOT list_contains(skills, item)) AS lacking
    FROM raw_to_core v
    JOIN (SELECT request_id, coalesce(profile.skills, []) AS skills FROM user_requests)
      ON len(v.stack) <= len(skills) + 1
    WHERE v.status = 'existing'
)
SELECT request_id, lacking[1] AS technology, count(*) AS vacancies
FROM fits
WHERE len(lacking) = 1
GROUP BY ALL
