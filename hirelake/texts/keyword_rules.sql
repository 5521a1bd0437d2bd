-- The lexicon, ranked from best to worst. With a mark at both ends and around every character
-- that separates words, a keyword occurs in a text exactly where it is a substring of it.
SELECT kind, entry_id, label, lower(keyword) AS keyword,
       chr(1) || regexp_replace(lower(keyword), '[^\pL\p{Nd}+#]', chr(1) || '\0' || chr(1), 'g')
           || chr(1) AS marked_keyword,
       row_number() OVER (ORDER BY priority, entry_id) AS standing
FROM lexicon
