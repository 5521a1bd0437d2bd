-- The current rows of the part of the log that had been inserted by each month's end.
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(inserted_at)), max(inserted_at), INTERVAL 1 MONTH
    ))) AS month_end
    FROM raw_vacancies
)
SELECT DISTINCT ON (month_end, source, link)
       month_end, source, link, version, status, name, salary
FROM months JOIN raw_vacancies ON inserted_at::DATE <= month_end
QUALIFY sign = 1 AND sum(sign) OVER (PARTITION BY month_end, source, link, version) > 0
ORDER BY version DESC, row_id DESC
