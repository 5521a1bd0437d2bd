-- The clean lines under each kind of heading.
-- uses: clean_lines, keyword_rules
WITH marked AS (
    SELECT fetch_id, line, place, arg_min(label, standing) AS heading
    FROM detail_texts
    JOIN clean_lines USING (description)
    LEFT JOIN keyword_rules ON kind = 'section' AND keyword = regexp_replace(lower(line), ':$', '')
    GROUP BY ALL
), placed AS (
    SELECT *, last(heading IGNORE NULLS) OVER (PARTITION BY fetch_id ORDER BY place) AS above
    FROM marked
)
SELECT fetch_id, coalesce(above, 'summary') AS section,
       string_agg(line, chr(10) ORDER BY place) AS body, count(*)::INT AS line_count
FROM placed
WHERE heading IS NULL
GROUP BY ALL
