-- Missing and distinct values per site, month and column.
WITH cells AS (
    SELECT source, strftime(date_of_download, '%Y%m')::INT AS ym,
           unnest(['link', 'name', 'location', 'level', 'company', 'salary', 'description',
                   'date_created', 'date_closed']) AS column_name,
           unnest([link, name, location, level, company, salary::TEXT, description,
                   nullif(date_created::TEXT, '1970-01-01'),
                   nullif(date_closed::TEXT, '1970-01-01')]) AS value
    FROM raw_vacancies
    WHERE sign = 1
)
SELECT source, ym, column_name, count(*) AS row_count,
       row_count - count(nullif(value, '')) AS missing,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       missing / row_count AS missing_rate
FROM cells
GROUP BY source, ym, column_name
