WITH scaled AS (
    SELECT *,
        CASE
            WHEN coalesce(max(water_level_m) OVER () - min(water_level_m) OVER (), 0) < 1e-9 THEN 0
            ELSE (water_level_m - min(water_level_m) OVER ())
                / (max(water_level_m) OVER () - min(water_level_m) OVER ())
        END AS water,
        CASE
            WHEN coalesce(max(rainfall_mm) OVER () - min(rainfall_mm) OVER (), 0) < 1e-9 THEN 0
            ELSE (rainfall_mm - min(rainfall_mm) OVER ())
                / (max(rainfall_mm) OVER () - min(rainfall_mm) OVER ())
        END AS rainfall,
        CASE
            WHEN coalesce(max(humidity_percent) OVER () - min(humidity_percent) OVER (), 0) < 1e-9 THEN 0
            ELSE (humidity_percent - min(humidity_percent) OVER ())
                / (max(humidity_percent) OVER () - min(humidity_percent) OVER ())
        END AS humidity,
        CASE
            WHEN coalesce(max(temperature_c) OVER () - min(temperature_c) OVER (), 0) < 1e-9 THEN 0
            ELSE (temperature_c - min(temperature_c) OVER ())
                / (max(temperature_c) OVER () - min(temperature_c) OVER ())
        END AS temperature
    FROM (${valid_readings}) JOIN province_centroids USING (province)
    WHERE humidity_percent IS NOT NULL
),
weighted AS (
    SELECT *, 0.42 * water + 0.30 * rainfall + 0.15 * is_flood::DOUBLE + 0.08 * humidity + 0.05 * temperature AS total
    FROM scaled
)
SELECT * EXCLUDE (total),
    CASE WHEN total > 1 THEN 1 WHEN total < 0 THEN 0 ELSE total END AS event_risk_score,
    obs_date AS event_date,
    hour(observed_at)::INTEGER AS event_hour,
    strftime(observed_at, '%Y-%m-%d %H:%M') AS event_time_label
FROM weighted
