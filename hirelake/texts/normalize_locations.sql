-- The places in each current row's location, as cities where the lexicon knows them.
-- uses: current_rows, keyword_rules
WITH places AS (
    SELECT source, link, regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS place
    FROM (SELECT *, unnest(regexp_split_to_array(location, '[,;/]')) AS piece FROM current_rows)
), labelled AS (
    SELECT source, link, place, arg_min(label, standing) AS label
    FROM places LEFT JOIN keyword_rules ON kind = 'city' AND keyword = lower(place)
    WHERE place != ''
    GROUP BY ALL
)
SELECT source, link, coalesce(label, place) AS city, count(label) > 0 AS known
FROM labelled
GROUP BY ALL
