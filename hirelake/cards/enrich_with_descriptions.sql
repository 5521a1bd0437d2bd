-- Each vacancy's last card with its last description.
-- uses: daily_cards, latest_details
WITH joined AS (
    SELECT DISTINCT ON (source, link)
           source, link, coalesce(d.name, c.name) AS name, location, company, fetch_id,
           replace(coalesce(description, ''), ';', '') AS description,
           list_transform(
               string_split(coalesce(tags, ''), chr(10)),
               lambda tag: regexp_replace(tag, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           ) AS pieces
    FROM daily_cards c LEFT JOIN latest_details d USING (source, link)
    ORDER BY day DESC
)
SELECT * EXCLUDE (pieces),
       list_filter(pieces, lambda tag, i: tag != '' AND list_position(pieces, tag) = i) AS tags
FROM joined
