WITH keyed AS (
    SELECT path, len(features) AS feature_count,
        flatten([coalesce(json_keys(item, '$.properties'), []) FOR item IN features]) AS present,
        [
            'detected_at', 'flood_events', 'flood_rate', 'province', 'rainfall_mm_mean', 'risk_score', 'sample_count',
            'water_level_m_mean'
        ] AS required
    FROM (${snapshot_collections})
),
compared AS (
    SELECT *, [name FOR name IN required IF feature_count > 0 AND NOT list_contains(present, name)] AS lacking
    FROM keyed
)
SELECT path,
    CASE
        WHEN feature_count IS NULL THEN 'unreadable'
        WHEN feature_count = 0 THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    if(feature_count IS NULL, NULL, lacking) AS missing_columns,
    feature_count
FROM compared
