-- Each vacancy's last card of each day as a raw row, with the description known that day.
-- uses: card_dates, daily_cards
SELECT DISTINCT ON (card_id)
       c.source, c.link,
       coalesce(d.name, c.name, '') AS name,
       coalesce(location, '') AS location,
       coalesce(level, '') AS level,
       coalesce(company, default_company, '') AS company,
       NULL::INT AS salary,
       replace(coalesce(description, ''), ';', '') AS description,
       coalesce(russian, day) AS date_created,
       day AS date_of_download,
       'existing' AS status, NULL::DATE AS date_closed, 1::BIGINT AS version, 1 AS sign
FROM daily_cards c
JOIN card_dates USING (card_id)
LEFT JOIN sites s ON s.source = c.source
LEFT JOIN detail_texts d
    ON d.source = c.source AND d.link = c.link
    AND description IS NOT NULL AND fetched_at::DATE <= day
ORDER BY fetched_at DESC, fetch_id DESC
