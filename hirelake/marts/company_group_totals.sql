-- Each unit's line of owners, and the open vacancies in and below it.
-- uses: company_directory, open_vacancies
WITH RECURSIVE rooted AS (
    SELECT company_id, [company_id] AS owners, industry
    FROM companies c
    WHERE NOT EXISTS (FROM companies p WHERE p.company_id = c.parent_id)
    UNION ALL
    SELECT c.company_id, list_append(owners, c.company_id), coalesce(c.industry, r.industry)
    FROM rooted r JOIN companies c ON c.parent_id = r.company_id
), own AS (
    SELECT company_id, count(*) AS vacancies
    FROM open_vacancies JOIN company_directory ON company_key = lower(trim(company, ' '))
    GROUP BY ALL
), totals AS (
    SELECT company_id, sum(vacancies)::BIGINT AS vacancies
    FROM (SELECT unnest(owners) AS company_id, vacancies FROM rooted JOIN own USING (company_id))
    GROUP BY ALL
)
SELECT company_id, owners[1] AS root_id, (len(owners) - 1)::INT AS depth,
       coalesce(rooted.industry, companies.industry) AS industry,
       coalesce(own.vacancies, 0) AS own_vacancies,
       coalesce(totals.vacancies, own.vacancies, 0) AS total_vacancies
FROM companies
LEFT JOIN rooted USING (company_id)
LEFT JOIN own USING (company_id)
LEFT JOIN totals USING (company_id)
