SELECT event_date, event_hour, province, count(*) AS event_count, sum(is_flood)::BIGINT AS flood_events,
    avg(rainfall_mm) AS rainfall_mm_mean, avg(water_level_m) AS water_level_m_mean,
    count(event_risk_score) AS scored_count, avg(event_risk_score) AS risk_score, max(observed_at) AS last_observed_at
FROM (${scored_events})
GROUP BY ALL
