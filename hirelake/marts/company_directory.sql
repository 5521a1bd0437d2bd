-- The newest entry under each company name.
SELECT DISTINCT ON (company_key) lower(trim(company, ' ')) AS company_key, company_id, industry
FROM companies
ORDER BY company_id DESC
