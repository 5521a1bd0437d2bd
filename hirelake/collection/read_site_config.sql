-- What each JSON settings file says about each site.
WITH documents AS (
    SELECT file_name,
           if(json_valid(content) AND regexp_matches(content, '^\s*\{'), content, NULL) AS document
    FROM config_files
    WHERE ends_with(file_name, '.json')
), settings AS (
    SELECT file_name, source, document,
           json_extract_string(document, 'base_' || source) AS base_url,
           list_filter(
               coalesce(json_extract_string(document, '$.professions[*].fullName'), []),
               lambda term: term IS NOT NULL
           ) AS terms
    FROM (SELECT *, unnest((SELECT list(source) FROM sites)) AS source FROM documents)
)
SELECT file_name, source, base_url, terms,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN base_url IS NULL THEN 'no_url'
            WHEN len(terms) = 0 THEN 'no_terms'
            ELSE 'ok' END AS status
FROM settings
