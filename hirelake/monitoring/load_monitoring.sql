-- What became of each site's rows on each day.
SELECT source, seen_at::DATE AS day,
       sum(copies)::BIGINT AS rows_in,
       rows_in - count(*) AS redelivered,
       count(*) - count(link) AS rejected,
       count(link) - count(DISTINCT content) FILTER (link IS NOT NULL) AS duplicates,
       count(link) - duplicates AS loaded,
       count(*) FILTER (received_at > seen_at + INTERVAL 1 HOUR) AS late,
       avg((coalesce(name, '') = '')::INT) AS no_name_rate,
       avg((coalesce(location, '') = '')::INT) AS no_location_rate,
       avg((coalesce(company, '') = '')::INT) AS no_company_rate,
       max(received_at) AS last_received_at
FROM (
    SELECT *, [link, name, location, level, company, date_text] AS content, count(*) AS copies
    FROM listing_cards
    GROUP BY ALL
)
GROUP BY source, day
