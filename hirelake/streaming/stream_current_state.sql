-- The current rows of the whole log.
-- uses: current_rows
SELECT source, link, version, row_id, name, location, company, salary, status, date_closed
FROM current_rows
