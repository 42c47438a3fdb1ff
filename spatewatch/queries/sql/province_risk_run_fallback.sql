WITH readings AS (${valid_readings}),
asked AS (SELECT DATE '2026-01-08' AS first_day, DATE '2026-01-15' AS last_day),
effective AS (${effective_window}),
run_readings AS (
    SELECT 1 AS run, 300 AS minimum, *
    FROM readings JOIN effective ON obs_date BETWEEN window_start AND window_end
)
SELECT
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end,
    TIMESTAMPTZ '2026-01-15 00:00:00+00' AS detected_at, 'observations' AS source_dataset, lon, lat,
    (SELECT window_start FROM effective) AS window_start, (SELECT window_end FROM effective) AS window_end
FROM (${run_scores})
WHERE lon IS NOT NULL
