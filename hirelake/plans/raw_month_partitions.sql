-- What the log holds per site and download month.
SELECT source, strftime(date_of_download, '%Y%m')::INT AS ym,
       count(*) AS row_count, sum(sign)::BIGINT AS net_sign, count(DISTINCT link) AS links,
       min(link) AS min_link, max(link) AS max_link
FROM raw_vacancies
GROUP BY ALL
