WITH scores AS (SELECT *, event_risk_score AS risk_score FROM (${scored_events}))
SELECT row_id, province, risk_score, risk_label,
    if(is_flood = 1, 'Flood event', 'No flood') AS flood_label,
    round_even(rainfall_mm * 100, 0) / 100 AS rainfall_mm,
    round_even(water_level_m * 100, 0) / 100 AS water_level_m,
    event_time_label,
    round_even(500 + 2200 * risk_score, 0)::INTEGER AS radius_m,
    round_even(70 + 110 * risk_score + 45 * is_flood, 0)::INTEGER AS alpha,
    round_even(100 + 90 * risk_score, 0)::INTEGER AS border,
    r, g, b
FROM (${coloured_scores})
