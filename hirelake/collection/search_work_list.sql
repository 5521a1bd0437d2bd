-- Every site with every live term and its address.
-- uses: read_search_terms, read_site_config
WITH terms AS (
    SELECT full_name AS term FROM read_search_terms WHERE file_name = 'terms.csv'
    UNION
    SELECT unnest(terms) FROM read_site_config WHERE file_name = 'variables.json'
)
SELECT source, term, base_url || '?text=' || replace(lower(term), ' ', '+') AS search_url
FROM sites JOIN terms ON source != 'fintech'
UNION ALL
SELECT source, '', base_url FROM sites WHERE source = 'fintech'
