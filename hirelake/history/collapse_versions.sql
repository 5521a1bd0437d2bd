-- The last +1 row of each version whose signs sum above 0.
SELECT source, link, version, (sum(sign) OVER same_version)::BIGINT AS net_sign,
       row_id, name, location, level, company, salary, description,
       date_created, date_of_download, status, date_closed
FROM raw_vacancies
WINDOW same_version AS (PARTITION BY source, link, version)
QUALIFY net_sign > 0 AND row_id = max(row_id) FILTER (sign = 1) OVER same_version
