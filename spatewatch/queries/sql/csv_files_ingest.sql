WITH lines AS (
    SELECT path, records[1] AS header, unnest(records[2:]) AS fields, unnest(range(1, len(records))) AS record_no
    FROM (${csv_file_records})
    WHERE path IN (SELECT path FROM (${csv_files_check}) WHERE status = 'ok')
),
named AS (
    SELECT path, record_no,
        fields[list_position(header, 'date')] AS date,
        fields[list_position(header, 'province')] AS province,
        fields[list_position(header, 'rainfall_mm')] AS rainfall_mm,
        fields[list_position(header, 'water_level_m')] AS water_level_m,
        fields[list_position(header, 'temperature_c')] AS temperature_c,
        fields[list_position(header, 'humidity_percent')] AS humidity_percent,
        fields[list_position(header, 'is_flood')] AS is_flood
    FROM lines
),
delivered AS (
    SELECT * REPLACE (CASE
        WHEN NOT bool_and(coalesce(is_flood, '') IN ('', 'True', 'False')) OVER (PARTITION BY path) THEN is_flood
        WHEN is_flood = 'True' THEN '1'
        WHEN is_flood = 'False' THEN '0'
    END AS is_flood)
    FROM named
)
SELECT path, record_no, string_split(path, '/')[-1] AS source_dataset,
    observed_at, obs_date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood
FROM (${cleaned_fields})
WHERE observed_at IS NOT NULL AND rainfall_mm IS NOT NULL AND water_level_m IS NOT NULL AND is_flood IS NOT NULL
