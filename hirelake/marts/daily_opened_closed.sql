-- The vacancies that open, close and remain on each day of each site.
-- uses: current_rows
WITH spans AS (
    SELECT source, date_created AS opens, if(status = 'closed', date_closed, NULL) AS closes
    FROM current_rows
    WHERE date_created != DATE '1970-01-01' AND (status != 'closed' OR date_closed >= date_created)
), days AS (
    SELECT source, unnest(generate_series(
        min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY
    ))::DATE AS day
    FROM spans
    GROUP BY source
)
SELECT source, day,
       count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day) - count(*) FILTER (closes <= day) AS open_at_end
FROM days JOIN spans USING (source)
GROUP BY ALL
