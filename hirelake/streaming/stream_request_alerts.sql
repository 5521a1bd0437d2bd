-- The vacancies that match each saved search. Given all cards at once, the first one is named.
SELECT request_id, c.source, link, min(card_id) AS card_id
FROM listing_cards c
JOIN user_requests r
    ON contains(lower(name), lower(name_has))
    AND (location_has IS NULL OR contains(lower(location), lower(location_has)))
    AND (r.source IS NULL OR r.source = c.source)
WHERE link IS NOT NULL
GROUP BY ALL
