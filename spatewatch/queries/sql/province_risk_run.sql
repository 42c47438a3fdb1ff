SELECT
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end,
    TIMESTAMPTZ '2025-11-01 00:00:00+00' AS detected_at, 'observations' AS source_dataset, lon, lat
FROM (${monthly_scores})
WHERE lon IS NOT NULL
