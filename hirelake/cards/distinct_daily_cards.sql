-- The different cards of each site and day.
SELECT source, seen_at::DATE AS day, link, name, location, level, company, date_text,
       count(DISTINCT card_id) AS sightings
FROM listing_cards
GROUP BY ALL
