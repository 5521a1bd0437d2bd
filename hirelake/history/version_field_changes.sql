-- The fields that differ between consecutive stated versions.
WITH stated AS (
    SELECT DISTINCT ON (source, link, version) *
    FROM raw_vacancies
    WHERE sign = 1
    ORDER BY row_id DESC
), fields AS (
    SELECT source, link, version, date_of_download,
           unnest(['name', 'location', 'level', 'company', 'salary', 'description', 'status'])
               AS field,
           unnest([name, location, level, company, salary::TEXT, description, status]) AS value
    FROM stated
)
SELECT source, link, version, field,
       lag(version) OVER history AS previous_version,
       lag(value) OVER history AS old_value,
       value AS new_value,
       date_of_download AS changed_on
FROM fields
WINDOW history AS (PARTITION BY source, link, field ORDER BY version)
QUALIFY previous_version IS NOT NULL AND old_value IS DISTINCT FROM new_value
