-- The last fetch of each vacancy that returned a description.
SELECT DISTINCT ON (source, link) *
FROM detail_texts
WHERE description IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC
