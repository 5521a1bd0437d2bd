-- The card of each vacancy that was received last.
SELECT DISTINCT ON (source, link)
       source, link, card_id, name, location, level, company, date_text, seen_at, received_at
FROM listing_cards
WHERE link IS NOT NULL
ORDER BY received_at DESC, card_id DESC
