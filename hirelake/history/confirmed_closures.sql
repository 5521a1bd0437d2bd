-- The sightings after which the site's next complete snapshot lacks the vacancy.
-- uses: daily_cards, snapshot_health
SELECT *
FROM (
    SELECT source, link,
           (SELECT min(h.day) FROM snapshot_health h
            WHERE h.source = c.source AND h.day > c.day AND state = 'ok') AS date_closed,
           day AS last_seen,
           lead(day) OVER (PARTITION BY source, link ORDER BY day) AS reopened_on
    FROM daily_cards c
)
WHERE date_closed IS NOT NULL AND (reopened_on IS NULL OR reopened_on > date_closed)
