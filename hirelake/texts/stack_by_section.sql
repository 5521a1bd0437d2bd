-- The vacancies that name each technology in each section of their last description.
-- uses: description_sections, keyword_rules, latest_details
WITH texts AS (
    SELECT *,
           chr(1) || regexp_replace(lower(body), '[^\pL\p{Nd}+#]', chr(1) || '\0' || chr(1), 'g')
               || chr(1) AS marked
    FROM description_sections SEMI JOIN latest_details USING (fetch_id)
), found AS (
    SELECT DISTINCT fetch_id, section, label AS technology
    FROM texts JOIN keyword_rules ON kind = 'stack' AND contains(marked, marked_keyword)
)
SELECT technology, section, count(*) AS vacancies, count(*) FILTER (sections = 1) AS only_here
FROM (SELECT *, count(*) OVER (PARTITION BY fetch_id, technology) AS sections FROM found)
GROUP BY ALL
