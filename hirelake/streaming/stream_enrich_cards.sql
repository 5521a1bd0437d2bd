-- Each vacancy and day with its last description fetched on that day.
-- uses: daily_cards
SELECT DISTINCT ON (card_id)
       c.source, c.link, day, fetch_id, replace(coalesce(description, ''), ';', '') AS description
FROM daily_cards c
LEFT JOIN detail_texts d
    ON d.source = c.source AND d.link = c.link
    AND description IS NOT NULL AND fetched_at::DATE = day
ORDER BY fetched_at DESC, fetch_id DESC
