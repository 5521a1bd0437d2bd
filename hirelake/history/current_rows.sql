-- The highest live version of each vacancy.
-- uses: collapse_versions
SELECT DISTINCT ON (source, link) * FROM collapse_versions ORDER BY version DESC
