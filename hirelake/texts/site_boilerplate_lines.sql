-- The lines, other than headings, in at least a quarter of a site's last texts.
-- uses: clean_descriptions, keyword_rules
WITH last_texts AS (
    SELECT DISTINCT ON (source, link) source, c.description
    FROM detail_texts JOIN clean_descriptions c USING (fetch_id)
    WHERE c.description != ''
    ORDER BY fetched_at DESC, fetch_id DESC
), lines AS (
    SELECT source, texts, unnest(string_split(description, chr(10))) AS line
    FROM (SELECT *, count(*) OVER (PARTITION BY source) AS texts FROM last_texts)
)
SELECT source, line, count(*) AS vacancies, count(*) / max(texts) AS share
FROM lines
ANTI JOIN keyword_rules ON kind = 'section' AND keyword = regexp_replace(lower(line), ':$', '')
GROUP BY ALL
HAVING vacancies >= 3 AND share >= 0.25
