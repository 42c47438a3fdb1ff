WITH required AS (
    SELECT *,
        ['date', 'humidity_percent', 'is_flood', 'province', 'rainfall_mm', 'temperature_c', 'water_level_m'] AS names
    FROM (${csv_file_records})
),
judged AS (
    SELECT *, [name FOR name IN names IF NOT list_contains(records[1], name)] AS lacking,
        CASE
            WHEN len(records) = 0 THEN 'empty'
            WHEN NOT is_well_quoted OR list_max([len(fields) FOR fields IN records]) > len(records[1]) THEN 'malformed'
        END AS fault
    FROM required
)
SELECT path,
    coalesce(fault, if(len(lacking) > 0, 'missing_columns', 'ok')) AS status,
    if(fault IS NULL, lacking, NULL) AS missing_columns,
    if(fault IS NULL, len(records) - 1, NULL) AS record_count
FROM judged
