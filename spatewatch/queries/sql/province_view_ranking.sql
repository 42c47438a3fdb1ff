SELECT province,
    row_number() OVER (
        ORDER BY risk_score DESC NULLS LAST, flood_rate DESC NULLS LAST, province NULLS LAST
    )::INTEGER AS risk_rank,
    risk_score, flood_rate, flood_events, sample_count, rainfall_mm_mean, water_level_m_mean,
    event_start, event_end, detected_at
FROM (${latest_recent_records})
