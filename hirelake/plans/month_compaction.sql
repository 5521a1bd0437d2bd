-- Per version and month, the newest rows of the sign that is in surplus.
SELECT row_id, source, link, version, sign::INT AS sign, ym
FROM (SELECT *, strftime(date_of_download, '%Y%m')::INT AS ym FROM raw_vacancies)
QUALIFY row_number() OVER (PARTITION BY source, link, version, ym, sign ORDER BY row_id DESC)
    <= sign * sum(sign) OVER (PARTITION BY source, link, version, ym)
