WITH mapped AS (${scored_events}),
options(option_kind, option_value, is_default) AS (
    SELECT 'date', event_date::VARCHAR, event_date = max(event_date) OVER () FROM mapped
    UNION SELECT 'location', 'All locations', true FROM mapped
    UNION SELECT 'location', province, false FROM mapped
    UNION SELECT 'hour', strftime(observed_at, '%H:00'), true FROM mapped
    WHERE (SELECT count(DISTINCT observed_at::TIME) FROM mapped) > 1
)
SELECT option_kind,
    row_number() OVER (
        PARTITION BY option_kind ORDER BY option_kind = 'location' AND is_default DESC, option_value
    )::INTEGER AS option_no,
    option_value, is_default
FROM options
