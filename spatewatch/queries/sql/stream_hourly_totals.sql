WITH readings AS (
    SELECT *, received_at > observed_at + INTERVAL 48 HOUR AS is_late
    FROM (${valid_readings}) JOIN province_centroids USING (province)
)
SELECT province, date_trunc('hour', observed_at) AS hour_start,
    count(*) FILTER (NOT is_late) AS sample_count,
    coalesce(sum(is_flood) FILTER (NOT is_late), 0)::BIGINT AS flood_events,
    avg(rainfall_mm) FILTER (NOT is_late) AS rainfall_mm_mean,
    max(water_level_m) FILTER (NOT is_late) AS water_level_m_max,
    count(*) FILTER (is_late) AS late_count
FROM readings
GROUP BY ALL
