-- The current rows that are open.
-- uses: current_rows
SELECT source, link, name, location, level, company, salary, description,
       date_created, date_of_download, version
FROM current_rows
WHERE status = 'existing'
