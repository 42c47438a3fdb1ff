SELECT event_date, province,
    count(*) AS sample_count,
    sum(is_flood)::BIGINT AS flood_events,
    avg(is_flood) AS flood_rate,
    avg(rainfall_mm) AS rainfall_mm_mean,
    avg(water_level_m) AS water_level_m_mean,
    avg(event_risk_score) AS risk_score,
    max(observed_at) AS detected_at,
    lon,
    lat,
    row_number() OVER (
        PARTITION BY event_date ORDER BY risk_score DESC NULLS LAST, flood_rate DESC, province
    )::INTEGER AS risk_rank,
    event_date = max(event_date) OVER () AS is_newest
FROM (${scored_events})
GROUP BY event_date, province, lon, lat
