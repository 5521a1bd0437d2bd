-- The links that two terms of a site share.
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY source, term) AS links
    FROM (SELECT DISTINCT source, term, link FROM listing_cards)
    WHERE term IS NOT NULL AND link IS NOT NULL
)
SELECT source, a.term AS term_a, b.term AS term_b, a.links AS links_a, b.links AS links_b,
       count(*) AS shared, shared / (links_a + links_b - shared) AS jaccard
FROM found a JOIN found b USING (source, link)
WHERE a.term < b.term
GROUP BY source, term_a, term_b, links_a, links_b
