-- The runs of consecutive snapshots that show each vacancy.
-- uses: snapshot_states
WITH counted AS (
    SELECT *, count(*) FILTER (NOT shown) OVER (PARTITION BY source, link ORDER BY day) AS absences
    FROM snapshot_states
)
SELECT source, link,
       (row_number() OVER (PARTITION BY source, link ORDER BY absences))::INT AS spell,
       min(day) AS first_day, max(day) AS last_day, count(*) AS snapshots,
       last(next_day ORDER BY day) AS date_closed
FROM counted
WHERE shown
GROUP BY source, link, absences
