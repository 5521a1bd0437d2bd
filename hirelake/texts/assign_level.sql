-- The best level rule in the stored level, or else in the name.
-- uses: current_rows, vacancy_keywords
SELECT DISTINCT ON (source, link)
       source, link, coalesce(label, 'unknown') AS level,
       CASE field WHEN 'level' THEN 'page' WHEN 'name' THEN 'name' ELSE 'none' END AS basis
FROM current_rows c
LEFT JOIN vacancy_keywords k ON k.row_id = c.row_id AND kind = 'level' AND field != 'description'
ORDER BY field != 'level', standing
