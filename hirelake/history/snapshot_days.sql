-- The days on which each site has linked cards, with their neighbours.
SELECT *, lag(day) OVER site AS previous_day, lead(day) OVER site AS next_day
FROM (SELECT DISTINCT source, seen_at::DATE AS day FROM listing_cards WHERE link IS NOT NULL)
WINDOW site AS (PARTITION BY source ORDER BY day)
