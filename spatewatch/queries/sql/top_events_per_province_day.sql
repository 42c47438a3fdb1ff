SELECT event_date, province,
    row_number() OVER (PARTITION BY event_date, province ORDER BY event_risk_score DESC, row_id)::INTEGER AS event_rank,
    row_id, observed_at, rainfall_mm, water_level_m, is_flood, event_risk_score
FROM (${scored_events})
WHERE event_risk_score IS NOT NULL
QUALIFY event_rank <= 3
