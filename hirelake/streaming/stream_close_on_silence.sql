-- Each vacancy's cards, cut at silences of more than 72 hours.
WITH gaps AS (
    SELECT *, max(seen_at) OVER (PARTITION BY source) AS clock,
           seen_at > lag(seen_at) OVER (PARTITION BY source, link ORDER BY seen_at)
               + INTERVAL 72 HOUR AS starts
    FROM (SELECT DISTINCT card_id, source, link, seen_at FROM listing_cards WHERE link IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source, link ORDER BY seen_at) AS spell
    FROM gaps
)
SELECT source, link, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, count(*) AS cards,
       if(clock > last_seen_at + INTERVAL 72 HOUR, 'closed', 'existing') AS status
FROM numbered
GROUP BY source, link, spell, clock
