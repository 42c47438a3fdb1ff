SELECT source_path, count(*) AS event_count, min(event_date) AS first_date, max(event_date) AS last_date,
    count(DISTINCT event_hour)::INTEGER AS distinct_hours,
    greatest(
        count(DISTINCT event_hour), count(DISTINCT minute(observed_at)), count(DISTINCT second(observed_at))
    ) > 1 AS has_hour_precision
FROM (${scored_events})
GROUP BY source_path
