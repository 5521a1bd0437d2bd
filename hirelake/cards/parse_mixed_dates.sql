-- The Russian or English reading of each card's date, also as export text.
-- uses: card_dates
SELECT card_id, coalesce(russian, english) AS parsed,
       coalesce(parsed::TEXT, '1970-01-01') AS vacancy_date
FROM card_dates
