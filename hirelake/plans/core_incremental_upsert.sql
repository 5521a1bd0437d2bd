-- The current rows before 1 November 2024 against those of the whole log.
-- uses: current_rows
WITH earlier AS (
    SELECT DISTINCT ON (source, link) *
    FROM raw_vacancies
    WHERE inserted_at < DATE '2024-11-01'
    QUALIFY sign = 1 AND sum(sign) OVER (PARTITION BY source, link, version) > 0
    ORDER BY version DESC, row_id DESC
)
SELECT source, link,
       CASE WHEN e.row_id IS NULL THEN 'inserted'
            WHEN c.row_id IS NULL THEN 'deleted'
            WHEN c.row_id = e.row_id THEN 'unchanged'
            ELSE 'updated' END AS action,
       e.version AS old_version, c.version AS new_version, c.name, c.status
FROM earlier e FULL JOIN current_rows c USING (source, link)
