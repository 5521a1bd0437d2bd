-- The vacancies whose last cards agree in name, company and location, and the first one seen.
WITH last_cards AS (
    SELECT DISTINCT ON (source, link) *,
           min(seen_at) OVER (PARTITION BY source, link) AS first_seen_at
    FROM listing_cards
    WHERE link IS NOT NULL
    ORDER BY seen_at DESC, card_id DESC
), fetched AS (
    SELECT DISTINCT ON (source, link) source, link, name AS fetched_name
    FROM detail_texts
    WHERE regexp_matches(name, '[^\s\pZ]')
    ORDER BY fetched_at DESC, fetch_id DESC
), folded AS (
    SELECT source, link, first_seen_at,
           list_transform(
               [if(regexp_matches(name, '[^\s\pZ]'), name, fetched_name),
                if(regexp_matches(company, '[^\s\pZ]'), company, default_company),
                coalesce(location, '')],
               lambda text: trim(regexp_replace(lower(text), '[\s\pZ]+', ' ', 'g'), ' ')
           ) AS job
    FROM last_cards
    LEFT JOIN fetched USING (source, link)
    LEFT JOIN sites USING (source)
)
SELECT source, link,
       first_value(source) OVER oldest_first AS main_source,
       first_value(link) OVER oldest_first AS main_link,
       count(*) OVER (PARTITION BY job) AS postings
FROM folded
WHERE job[1] != '' AND job[2] != ''
WINDOW oldest_first AS (PARTITION BY job ORDER BY first_seen_at, source, link)
QUALIFY postings > 1
