-- Every two documents that share 80% of their word pairs are linked; groups follow the links.
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(words[:greatest(len(words) - 1, 1)]) AS word,
           coalesce(unnest(words[2:]), '') AS next_word
    FROM texts
), sizes AS (
    SELECT doc_id, count(word) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (word, next_word)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
