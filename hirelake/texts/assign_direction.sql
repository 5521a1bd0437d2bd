-- The best direction rule in the name.
-- uses: current_rows, vacancy_keywords
SELECT source, link, coalesce(arg_min(label, standing), 'other') AS direction,
       arg_min(entry_id, standing) AS entry_id, count(DISTINCT label)::INT AS candidates
FROM current_rows c
LEFT JOIN vacancy_keywords k ON k.row_id = c.row_id AND kind = 'direction' AND field = 'name'
GROUP BY ALL
