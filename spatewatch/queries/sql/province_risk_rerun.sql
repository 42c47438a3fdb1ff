WITH stored AS (
    SELECT province, detected_at, 0 AS appended FROM risk_history
    UNION ALL
    SELECT province, detected_at + to_hours(unnest([1, 2])), 1 FROM (${province_risk_run})
)
SELECT province, count(*) AS table_rows, sum(appended)::BIGINT AS appended_rows, max(detected_at) AS newest_detected_at
FROM stored
WHERE province IS NOT NULL
GROUP BY province
