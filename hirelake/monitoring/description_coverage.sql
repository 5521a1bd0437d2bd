-- The vacancies not logged before the day of their first card, and their wait for a description.
WITH vacancies AS (
    SELECT source, link, min(seen_at) AS seen,
           (SELECT min(fetched_at) FROM detail_texts d
            WHERE d.source = c.source AND d.link = c.link
              AND regexp_matches(description, '[^\s\pZ]')) AS fetched
    FROM listing_cards c
    WHERE link IS NOT NULL
    GROUP BY source, link
)
SELECT source, seen::DATE AS day, count(*) AS new_vacancies, count(fetched) AS described,
       count(*) FILTER (fetched::DATE <= seen::DATE) AS described_that_day,
       avg(greatest(floor(epoch(fetched - seen)), 0) / 3600) FILTER (fetched IS NOT NULL)
           AS avg_hours_waited
FROM vacancies v
WHERE NOT EXISTS (
    SELECT 1 FROM raw_vacancies r
    WHERE r.source = v.source AND r.link = v.link AND r.date_of_download < v.seen::DATE
)
GROUP BY source, day
