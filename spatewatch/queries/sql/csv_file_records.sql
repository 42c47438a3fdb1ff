-- Every CSV file as a list of records. Commas and line ends outside quotes first become control characters.
WITH texts AS (SELECT path, regexp_replace(content, '^\x{FEFF}', '') AS text FROM csv_files),
marked AS (
    SELECT path, array_to_string(list_transform(string_split(text, '"'), lambda part, position: if(
        position % 2 = 1, regexp_replace(replace(part, ',', chr(31)), '\r?\n', chr(30), 'g'), part
    )), '"') AS text
    FROM texts
),
quoted AS (
    SELECT path, [string_split(line, chr(31)) FOR line IN string_split(text, chr(30)) IF line != ''] AS records
    FROM marked
)
SELECT path,
    len([field FOR field IN flatten(records) IF NOT regexp_full_match(field, '[^"]*|"([^"]|"")*"')]) = 0
        AS is_well_quoted,
    [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN fields] FOR fields IN records] AS records
FROM quoted
