WITH run_readings AS (
    SELECT request_id AS run, coalesce(min_samples, 300) AS minimum, readings.*
    FROM run_requests
    JOIN (${run_request_windows}) USING (request_id)
    JOIN (${valid_readings}) AS readings ON obs_date BETWEEN window_start AND window_end
)
SELECT
    run AS request_id,
    province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean,
    temperature_c_mean, humidity_percent_mean, risk_score, event_start, event_end
FROM (${run_scores})
WHERE lon IS NOT NULL
