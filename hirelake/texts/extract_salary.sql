-- The rouble amounts on the first pay line of each description.
-- uses: clean_lines
WITH pay_lines AS (
    SELECT fetch_id, arg_min(regexp_replace(lower(line), '^\pL+: ?', ''), place) AS pay
    FROM detail_texts JOIN clean_lines USING (description)
    WHERE regexp_matches(lower(line), '^(зарплата|оклад|доход):')
    GROUP BY ALL
), amounts AS (
    SELECT fetch_id,
           regexp_extract(pay, replace(
               '^(от ?N( ?до ?N)?|N ?[-–] ?N|до ?N|N) ?(тыс\.)? ?(₽|руб)', 'N', '\d( ?\d){0,11}'
           )) AS phrase,
           list_transform(
               regexp_extract_all(replace(phrase, ' ', ''), '\d+'),
               lambda digits: digits::BIGINT * if(contains(phrase, 'тыс.'), 1000, 1)
           ) AS numbers
    FROM pay_lines
)
SELECT fetch_id,
       if(phrase LIKE 'до%', NULL, numbers[1]) AS salary_from,
       if(phrase LIKE 'от%', numbers[2], numbers[-1]) AS salary_to
FROM amounts
WHERE phrase != ''
