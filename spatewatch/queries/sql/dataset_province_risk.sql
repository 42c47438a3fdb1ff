WITH run_readings AS (SELECT source_path AS run, 100 AS minimum, * FROM (${valid_readings}))
SELECT
    run AS source_path, string_split(run, '/')[-1] AS source_dataset,
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end
FROM (${run_scores})
WHERE lon IS NOT NULL
