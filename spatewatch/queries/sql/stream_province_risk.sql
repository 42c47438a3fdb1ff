WITH readings AS (${valid_readings}),
run_readings AS (SELECT max(obs_date) OVER () AS run, 300 AS minimum, * FROM readings QUALIFY obs_date >= run - 6)
SELECT
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end, lon, lat,
    run - 6 AS window_start, run AS window_end
FROM (${run_scores})
WHERE lon IS NOT NULL
