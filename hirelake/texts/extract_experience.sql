-- The years on the first line of each description that speaks of experience.
-- uses: clean_lines
WITH phrases AS (
    SELECT fetch_id, place, regexp_extract(
        lower(line),
        '(?:^|[^\d.,]|(?:^|\D)[.,])(\d\d?)(?:\+|[-–](\d\d?))? (?:года?|лет)(?:$|[^\pL\p{Nd}])',
        ['low', 'high']
    ) AS span
    FROM detail_texts JOIN clean_lines USING (description)
    WHERE contains(lower(line), 'опыт')
)
SELECT DISTINCT ON (fetch_id)
       fetch_id, span.low::INT AS min_years, try_cast(span.high AS INT) AS max_years
FROM phrases
WHERE span.low != ''
ORDER BY place
