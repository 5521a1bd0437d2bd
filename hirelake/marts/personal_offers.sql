-- The ten open vacancies that best fit each profile.
-- uses: company_directory, raw_to_core
WITH candidates AS (
    SELECT request_id, v.source, link, date_created,
           coalesce(list_contains(profile.industries, industry), false) AS industry_match,
           len(list_filter(v.stack, lambda skill: list_contains(profile.skills, skill)))::INT
               AS shared_skills
    FROM raw_to_core v
    LEFT JOIN company_directory ON company_key = lower(company)
    JOIN user_requests
        ON list_contains(profile.industries, industry) OR list_has_any(profile.skills, v.stack)
    WHERE v.status = 'existing'
)
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY industry_match DESC, shared_skills DESC, date_created DESC NULLS LAST,
                    source, link
       ))::INT AS rank,
       source, link, industry_match, shared_skills
FROM candidates
QUALIFY rank <= 10
