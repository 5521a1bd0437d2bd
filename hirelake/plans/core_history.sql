-- The runs of stated versions, up to the current one, whose classified values are equal.
-- uses: current_rows, keyword_rules
WITH stated AS (
    SELECT DISTINCT ON (r.source, r.link, r.version) r.*
    FROM raw_vacancies r
    JOIN current_rows c ON c.source = r.source AND c.link = r.link AND r.version <= c.version
    WHERE r.sign = 1
    ORDER BY r.row_id DESC
), fields AS (
    SELECT row_id, unnest(['level', 'name', 'description']) AS field,
           unnest([level, name, description]) AS text
    FROM stated
), texts AS (
    SELECT *,
           chr(1) || regexp_replace(lower(text), '[^\pL\p{Nd}+#]', chr(1) || '\0' || chr(1), 'g')
               || chr(1) AS marked
    FROM fields
), labels AS (
    SELECT row_id,
           arg_min(label, standing) FILTER (kind = 'level' AND field = 'level') AS by_page,
           arg_min(label, standing) FILTER (kind = 'level' AND field = 'name') AS by_name,
           arg_min(label, standing) FILTER (kind = 'direction' AND field = 'name') AS direction,
           list(DISTINCT label) FILTER (kind = 'stack' AND field != 'level') AS stack
    FROM texts JOIN keyword_rules ON contains(marked, marked_keyword)
    GROUP BY row_id
), states AS (
    SELECT source, link, version, date_of_download AS valid_from,
           {name: nullif(trim(name, ' '), ''),
            location: nullif(trim(location, ' '), ''),
            company: nullif(trim(company, ' '), ''),
            level: coalesce(by_page, by_name, 'unknown'),
            direction: coalesce(direction, 'other'),
            stack: coalesce(list_sort(stack), []),
            salary: if(salary > 0, salary, NULL),
            status: status} AS state
    FROM stated LEFT JOIN labels USING (row_id)
), starts AS (
    SELECT * FROM states
    QUALIFY lag(state) OVER (PARTITION BY source, link ORDER BY version) IS DISTINCT FROM state
)
SELECT source, link, (row_number() OVER in_order)::INT AS period, version, valid_from,
       lead(valid_from) OVER in_order AS valid_to, state.*
FROM starts
WINDOW in_order AS (PARTITION BY source, link ORDER BY version)
