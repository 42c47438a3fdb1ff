WITH features AS (
    SELECT path, crs_name, unnest(features) AS feature, generate_subscripts(features, 1)::INTEGER AS feature_no
    FROM (${snapshot_collections})
),
typed AS (
    SELECT *,
        [if(json_type(value) = 'VARCHAR', value ->> '$', NULL) FOR value IN json_extract(feature -> 'properties', [
            'province', 'source_dataset', 'event_start', 'event_end', 'detected_at'
        ])] AS texts,
        [if(json_type(value) IN ('BIGINT', 'UBIGINT'), try_cast(value AS BIGINT), NULL) FOR value IN json_extract(
            feature -> 'properties', ['sample_count', 'flood_events']
        )] AS counts,
        [if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), value::DOUBLE, NULL)
        FOR value IN json_extract(feature, [
            '$.properties.flood_rate', '$.properties.rainfall_mm_mean', '$.properties.water_level_m_mean',
            '$.properties.temperature_c_mean', '$.properties.humidity_percent_mean', '$.properties.risk_score',
            '$.geometry.coordinates[0]', '$.geometry.coordinates[1]'
        ])] AS numbers
    FROM features
),
dated AS (
    SELECT *,
        [
            if(regexp_full_match(text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3])(:[0-5]\d){2})?'),
                try_cast(text[:10] AS DATE), NULL)
            FOR text IN texts[3:4]
        ] AS days,
        regexp_extract(
            texts[5], '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3])(?::[0-5]\d){2}(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'zone']
        ) AS instant,
        (feature ->> '$.geometry.type') = 'Point' AND numbers[7] + numbers[8] IS NOT NULL AS is_point
    FROM typed
)
SELECT path, feature_no, texts[1] AS province, counts[1] AS sample_count, counts[2] AS flood_events,
    numbers[1] AS flood_rate, numbers[2] AS rainfall_mm_mean, numbers[3] AS water_level_m_mean,
    numbers[4] AS temperature_c_mean, numbers[5] AS humidity_percent_mean, numbers[6] AS risk_score,
    days[1] AS event_start, days[2] AS event_end,
    try_cast(instant.clock || if(instant.zone = '', 'Z', instant.zone) AS TIMESTAMPTZ) AS detected_at,
    texts[2] AS source_dataset, if(is_point, numbers[7], NULL) AS x, if(is_point, numbers[8], NULL) AS y, crs_name
FROM dated
