-- The clean lines of every stored description. It knows only the commonest named entities.
WITH stored AS (
    SELECT description FROM detail_texts UNION SELECT description FROM raw_vacancies
), untagged AS (
    SELECT description, array_to_string(list_transform(
        regexp_extract_all(description, '</?[A-Za-z][^>]*>|[^<]+|<'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '(?is)</?(br|p|div|ul|ol|li|h[1-6])([\s\pZ/].*)?>')
                THEN chr(10)
            WHEN regexp_full_match(piece, '(?s)<.+') THEN ''
            ELSE piece END
    ), '') AS text
    FROM stored
), decoded AS (
    SELECT description, array_to_string(list_transform(
        regexp_extract_all(text, '&#?\w+;|[^&]+|&'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '&#(\d+|x[0-9A-Fa-f]+);')
                THEN chr(('0' || piece[3:-2])::INT)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                '&nbsp;': ' ', '&laquo;': '«', '&raquo;': '»', '&ndash;': '–', '&mdash;': '—'
            }[piece], piece) END
    ), '') AS text
    FROM untagged
), lines AS (
    SELECT description, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(replace(text, ';', ''), chr(10)) AS pieces FROM decoded)
)
SELECT description, trim(regexp_replace(piece, '[\s\pZ]+', ' ', 'g')) AS line, min(place) AS place
FROM lines
WHERE line != ''
GROUP BY ALL
