WITH totals AS (
    SELECT province, obs_date, ${reading_figures},
        count(*) FILTER (received_at >= TIMESTAMP '2025-10-25') AS added_count
    FROM (${valid_readings})
    GROUP BY province, obs_date
)
SELECT * EXCLUDE (flood_rate, event_start, event_end),
    CASE added_count WHEN 0 THEN 'kept' WHEN sample_count THEN 'inserted' ELSE 'updated' END AS merge_action
FROM totals
