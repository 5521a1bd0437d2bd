-- Each site's links per calendar day, against the median of its last seven snapshots.
-- uses: daily_cards
WITH volumes AS (
    SELECT source, day, count(*) AS links FROM daily_cards GROUP BY ALL
), days AS (
    SELECT source, unnest(generate_series(
        min(day), (SELECT max(day) FROM volumes), INTERVAL 1 DAY
    ))::DATE AS day
    FROM volumes
    GROUP BY source
), compared AS (
    SELECT source, day, coalesce(links, 0) AS links,
           (SELECT list_median(list(v.links::DOUBLE ORDER BY v.day DESC)[:7]) FROM volumes v
            WHERE v.source = d.source AND v.day < d.day) AS baseline
    FROM days d LEFT JOIN volumes USING (source, day)
), judged AS (
    SELECT *, CASE WHEN links = 0 THEN 'missing'
                   WHEN links * 2 < baseline THEN 'partial'
                   ELSE 'ok' END AS state
    FROM compared
)
SELECT *, (day - max(day) FILTER (state = 'ok') OVER (PARTITION BY source ORDER BY day))::INT
              AS days_stale
FROM judged
