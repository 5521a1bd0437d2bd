-- The statements and cancels that each site's last snapshot adds to the log.
-- uses: current_rows, daily_cards, snapshot_days
WITH last_days AS (
    SELECT source, day FROM snapshot_days WHERE next_day IS NULL
), listed AS (
    SELECT source, link, card_id, name AS card_name, location AS card_location
    FROM daily_cards JOIN last_days USING (source, day)
), changed AS (
    SELECT *
    FROM current_rows FULL JOIN listed USING (source, link) JOIN last_days USING (source)
    WHERE CASE WHEN card_id IS NULL THEN status = 'existing'
               ELSE (status = 'existing' AND coalesce(card_name, name) = name
                     AND coalesce(card_location, location) = location) IS NOT TRUE END
)
SELECT source, link,
       coalesce(card_name, name, '') AS name,
       coalesce(card_location, location, '') AS location,
       if(card_id IS NULL, 'closed', 'existing') AS status,
       if(card_id IS NULL, day, NULL) AS date_closed,
       day AS date_of_download,
       (SELECT coalesce(max(r.version), 0) + 1 FROM raw_vacancies r
        WHERE r.source = c.source AND r.link = c.link) AS version,
       1 AS sign
FROM changed c
UNION ALL
SELECT source, link, name, location, status, date_closed, date_of_download, version, -1
FROM changed
WHERE row_id IS NOT NULL
