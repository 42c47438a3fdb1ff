SELECT
    province,
    sample_count,
    flood_events,
    if(isfinite(flood_rate), flood_rate, NULL) AS flood_rate,
    if(isfinite(rainfall_mm_mean), rainfall_mm_mean, NULL) AS rainfall_mm_mean,
    if(isfinite(water_level_m_mean), water_level_m_mean, NULL) AS water_level_m_mean,
    if(isfinite(temperature_c_mean), temperature_c_mean, NULL) AS temperature_c_mean,
    if(isfinite(humidity_percent_mean), humidity_percent_mean, NULL) AS humidity_percent_mean,
    if(isfinite(risk_score), risk_score, NULL) AS risk_score,
    event_start,
    event_end,
    detected_at,
    source_dataset,
    if(isfinite("geometry".lon), "geometry".lon, NULL) AS lon,
    if(isfinite("geometry".lat), "geometry".lat, NULL) AS lat
FROM risk_history
