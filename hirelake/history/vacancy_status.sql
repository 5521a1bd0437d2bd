-- When each vacancy was seen, and the snapshot that closed it.
-- uses: daily_cards, snapshot_days
SELECT source, link, min(day) AS first_seen, max(day) AS last_seen, count(*) AS days_seen,
       if(bool_or(next_day IS NULL), 'existing', 'closed') AS status,
       last(next_day ORDER BY day) AS date_closed
FROM daily_cards JOIN snapshot_days USING (source, day)
GROUP BY ALL
