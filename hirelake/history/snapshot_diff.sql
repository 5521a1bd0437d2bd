-- The vacancies of each site's last two snapshots.
-- uses: daily_cards, snapshot_days
SELECT s.source, link,
       CASE WHEN count(*) = 2 THEN 'existing'
            WHEN bool_or(c.day = s.day) THEN 'new'
            ELSE 'closed' END AS change,
       previous_day, s.day
FROM snapshot_days s JOIN daily_cards c ON c.source = s.source AND c.day IN (previous_day, s.day)
WHERE next_day IS NULL
GROUP BY ALL
