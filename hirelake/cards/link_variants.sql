-- The canonical links that have several spellings.
WITH spellings AS (
    SELECT source, link, count(DISTINCT card_id) AS seen,
           regexp_extract(
               split_part(link, '#', 1),
               '^(.*?://)([^/?]*@)?([^/?]*)([^?]*)\??(.*)',
               ['scheme', 'login', 'host', 'path', 'query']
           ) AS part
    FROM listing_cards
    WHERE link IS NOT NULL
    GROUP BY source, link
), filtered AS (
    SELECT *, array_to_string(
        list_filter(string_split(part.query, '&'), lambda p: NOT starts_with(p, 'utm_')), '&'
    ) AS query
    FROM spellings
)
SELECT source,
       if(contains(link, '://'),
          lower(part.scheme) || part.login || lower(part.host) || rtrim(part.path, '/')
              || if(query != '', '?' || query, ''),
          link) AS canonical_link,
       first(link ORDER BY seen DESC, link) AS main_link,
       count(*) AS variants,
       sum(seen)::BIGINT AS cards
FROM filtered
GROUP BY ALL
HAVING variants > 1
