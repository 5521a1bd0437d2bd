-- Each vacancy on every snapshot day since its first, with its last card up to that day.
-- uses: daily_cards, snapshot_days
SELECT DISTINCT ON (s.source, link, s.day)
       s.*, link, c.day = s.day AS shown,
       coalesce(name, '') AS name, coalesce(location, '') AS location
FROM snapshot_days s JOIN daily_cards c ON c.source = s.source AND c.day <= s.day
ORDER BY c.day DESC
