-- The card of each vacancy and day that was seen last.
SELECT DISTINCT ON (source, link, day) *, seen_at::DATE AS day
FROM listing_cards
WHERE link IS NOT NULL
ORDER BY seen_at DESC, card_id DESC
