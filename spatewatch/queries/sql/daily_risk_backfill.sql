WITH readings AS (${valid_readings}),
run_readings AS (
    SELECT run, 300 AS minimum, readings.*
    FROM (SELECT DISTINCT obs_date AS run FROM readings) JOIN readings ON obs_date BETWEEN run - 7 AND run
)
SELECT
    run AS run_date,
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end, lon, lat
FROM (${run_scores})
WHERE lon IS NOT NULL
