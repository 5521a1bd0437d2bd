-- The rules that the rows of each version break.
WITH versions AS (
    SELECT source, link, version, sum(sign)::BIGINT AS net, count(*) AS row_count,
           count(DISTINCT last_day(date_of_download)) AS months,
           bool_or(sign = 1 AND status = 'closed' AND date_closed IS NULL) AS undated,
           bool_or(sign = 1 AND date_closed < date_created) AS reversed
    FROM raw_vacancies
    GROUP BY ALL
), judged AS (
    SELECT *, [
        if(net > 1, 'duplicate_state', NULL),
        if(net < 0, 'orphan_cancel', NULL),
        if(net > 0 AND version < max(version) FILTER (net > 0) OVER vacancy, 'not_cancelled', NULL),
        if(months > 1, 'split_months', NULL),
        if(version > 1 AND NOT contains(list(version) OVER vacancy, version - 1),
           'version_gap', NULL),
        if(undated, 'closed_without_date', NULL),
        if(reversed, 'closed_before_created', NULL)
    ] AS problems
    FROM versions
    WINDOW vacancy AS (PARTITION BY source, link)
)
SELECT source, link, version, unnest(list_distinct(problems)) AS problem, net, row_count
FROM judged
