-- The open vacancies per direction and industry.
-- uses: company_directory, raw_to_core
WITH vacancies AS (
    SELECT unnest([direction, 'all']) AS direction, coalesce(industry, 'unknown') AS industry
    FROM raw_to_core LEFT JOIN company_directory ON company_key = lower(company)
    WHERE status = 'existing'
)
SELECT direction, industry, count(*) AS vacancies,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY direction) AS percent
FROM vacancies
GROUP BY direction, industry
