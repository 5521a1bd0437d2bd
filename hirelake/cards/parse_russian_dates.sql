-- The Russian reading of each date text.
-- uses: card_dates
SELECT card_id, date_text, russian AS date_created FROM card_dates WHERE date_text IS NOT NULL
