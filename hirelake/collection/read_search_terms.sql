-- The first field of each record of the CSV settings files, unless it is blank.
WITH fields AS (
    SELECT file_name,
           unnest(regexp_extract_all(
               content || chr(10),
               '("(?:[^"]|"")*"|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,\n]*))*\r?\n',
               1
           )) AS field
    FROM config_files
    WHERE ends_with(file_name, '.csv')
)
SELECT file_name, if(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS full_name
FROM fields
WHERE regexp_matches(full_name, '[^\s\pZ]')
