-- A version for each state that differs from the one before, and a cancel for all but the last.
-- uses: snapshot_states
WITH changes AS (
    SELECT *, {'shown': shown, 'name': name, 'location': location} AS state
    FROM snapshot_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY source, link ORDER BY day)
), versions AS (
    SELECT *, row_number() OVER (vacancy ORDER BY day) AS version, count(*) OVER vacancy AS newest
    FROM changes
    WINDOW vacancy AS (PARTITION BY source, link)
)
SELECT source, link, version, unnest(if(version = newest, [1], [1, -1])) AS sign, name, location,
       if(shown, 'existing', 'closed') AS status,
       day AS date_of_download,
       if(shown, NULL, day) AS date_closed
FROM versions
