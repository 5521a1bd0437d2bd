-- Each description as its clean lines.
-- uses: clean_lines
SELECT fetch_id,
       if(d.description IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY place), ''))
           AS description
FROM detail_texts d LEFT JOIN clean_lines USING (description)
GROUP BY fetch_id, d.description
