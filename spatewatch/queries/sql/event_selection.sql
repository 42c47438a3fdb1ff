SELECT row_id, observed_at, province, event_hour, rainfall_mm, water_level_m, is_flood, event_risk_score
FROM (${scored_events})
WHERE event_date = DATE '2025-10-30' AND province = 'Marovan' AND event_hour IN (6, 7, 8, 17, 18)
