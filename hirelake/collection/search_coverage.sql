-- The captured and failed pages of each planned search on each day.
-- uses: search_work_list
WITH planned AS (
    SELECT source, term, unnest((
        SELECT generate_series(min(captured_at)::DATE, max(captured_at)::DATE, INTERVAL 1 DAY)
        FROM captures
    ))::DATE AS day
    FROM search_work_list
)
SELECT p.source, p.term, day,
       count(DISTINCT page_id) AS pages,
       count(DISTINCT page_id) FILTER (coalesce(html, '') = '') AS failed_pages,
       count(*) FILTER (html != '') > 0 AS covered
FROM planned p
LEFT JOIN captures c
    ON kind = 'listing' AND c.source = p.source
    AND coalesce(c.term, '') = p.term AND captured_at::DATE = day
GROUP BY ALL
