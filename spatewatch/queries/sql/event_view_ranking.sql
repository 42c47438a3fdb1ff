SELECT province, risk_rank, risk_score, flood_rate, flood_events, sample_count, rainfall_mm_mean, water_level_m_mean,
    event_date AS event_start, event_date AS event_end, detected_at, lon, lat
FROM (${daily_event_scores})
WHERE is_newest
