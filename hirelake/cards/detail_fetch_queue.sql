-- The vacancies of each site's last snapshot that lack a recent description.
-- uses: daily_cards, snapshot_days
WITH fetches AS (
    SELECT source, link, day, count(fetch_id) AS attempts,
           max(fetched_at) FILTER (regexp_matches(description, '[^\s\pZ]')) AS last_success
    FROM daily_cards
    JOIN snapshot_days USING (source, day)
    LEFT JOIN detail_texts USING (source, link)
    WHERE next_day IS NULL
    GROUP BY ALL
)
SELECT source, link,
       CASE WHEN attempts = 0 THEN 'never_fetched'
            WHEN last_success IS NULL THEN 'failed'
            WHEN day - last_success::DATE > 7 THEN 'stale' END AS reason,
       attempts, last_success
FROM fetches
WHERE reason IS NOT NULL
