-- The current rows, cleaned and classified.
-- uses: assign_direction, assign_level, clean_lines, current_rows, vacancy_keywords
SELECT source, link,
       nullif(trim(name, ' '), '') AS name,
       nullif(trim(location, ' '), '') AS location,
       nullif(trim(company, ' '), '') AS company,
       assign_level.level, direction,
       (SELECT coalesce(list_sort(list(DISTINCT label)), []) FROM vacancy_keywords k
        WHERE k.row_id = c.row_id AND kind = 'stack' AND field != 'level') AS stack,
       if(salary > 0, salary, NULL) AS salary,
       (SELECT string_agg(line, chr(10) ORDER BY place) FROM clean_lines l
        WHERE l.description = c.description) AS description,
       nullif(date_created, DATE '1970-01-01') AS date_created,
       status, date_closed, version
FROM current_rows c
JOIN assign_level USING (source, link)
JOIN assign_direction USING (source, link)
