WITH fields AS (
    SELECT raw.source_path, unnest([
        {field_name: 'date', text: raw.date, value: NULL, is_read: typed.observed_at IS NOT NULL},
        {field_name: 'province', text: raw.province, value: NULL, is_read: lon IS NOT NULL},
        {field_name: 'rainfall_mm', text: raw.rainfall_mm, value: typed.rainfall_mm, is_read: false},
        {field_name: 'water_level_m', text: raw.water_level_m, value: typed.water_level_m, is_read: false},
        {field_name: 'temperature_c', text: raw.temperature_c, value: typed.temperature_c, is_read: false},
        {field_name: 'humidity_percent', text: raw.humidity_percent, value: typed.humidity_percent, is_read: false},
        {field_name: 'is_flood', text: raw.is_flood, value: typed.flag_number, is_read: false}
    ], recursive := true)
    FROM observations AS raw
    JOIN (${parsed_observations}) AS typed USING (row_id)
    LEFT JOIN province_centroids ON province_centroids.province = typed.province
),
sorted AS (
    SELECT *, CASE
        WHEN coalesce(text, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None') THEN 'missing'
        WHEN is_read OR value IS NOT NULL THEN 'readable'
        ELSE 'unreadable'
    END AS state
    FROM fields
)
SELECT source_path, field_name,
    count(*) FILTER (state = 'missing') AS missing_count,
    count(*) FILTER (state = 'unreadable') AS unreadable_count,
    count(*) FILTER (state = 'readable') AS readable_count,
    min(value) AS min_value,
    max(value) AS max_value
FROM sorted
GROUP BY ALL
