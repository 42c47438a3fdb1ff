WITH readings AS (${csv_files_ingest}),
asked AS (SELECT DATE '2025-10-01' AS first_day, DATE '2025-10-31' AS last_day),
effective AS (${effective_window}),
run_readings AS (
    SELECT 1 AS run, 30 AS minimum, *
    FROM readings JOIN effective ON obs_date BETWEEN window_start AND window_end
)
SELECT
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end,
    TIMESTAMPTZ '2025-11-01 00:00:00+00' AS detected_at, 'inbox' AS source_dataset, lon, lat
FROM (${run_scores})
WHERE lon IS NOT NULL
