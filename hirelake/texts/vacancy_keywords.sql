-- The lexicon entries that occur in the level, name and description of each current row.
-- uses: current_rows, keyword_rules
WITH fields AS (
    SELECT row_id, unnest(['level', 'name', 'description']) AS field,
           unnest([level, name, description]) AS text
    FROM current_rows
), texts AS (
    SELECT *,
           chr(1) || regexp_replace(lower(text), '[^\pL\p{Nd}+#]', chr(1) || '\0' || chr(1), 'g')
               || chr(1) AS marked
    FROM fields
)
SELECT row_id, field, kind, entry_id, label, standing
FROM texts JOIN keyword_rules ON contains(marked, marked_keyword)
