-- Each vacancy's predecessor, followed back to the first posting.
-- uses: current_rows
WITH RECURSIVE predecessors AS (
    SELECT b.source, b.link, first(a.link ORDER BY a.date_closed DESC, a.link) AS previous_link
    FROM current_rows b
    LEFT JOIN current_rows a
        ON (a.source, a.name, a.company) = (b.source, b.name, b.company)
        AND a.name != '' AND a.company != '' AND a.status = 'closed'
        AND a.date_created > DATE '1970-01-01' AND a.date_created < a.date_closed
        AND b.date_created BETWEEN a.date_closed AND a.date_closed + 30
    GROUP BY ALL
), chains AS (
    SELECT *, link AS first_link, 0 AS reposts FROM predecessors WHERE previous_link IS NULL
    UNION ALL
    SELECT p.*, first_link, reposts + 1
    FROM chains c JOIN predecessors p ON p.source = c.source AND p.previous_link = c.link
)
SELECT * FROM chains
