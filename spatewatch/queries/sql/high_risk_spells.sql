WITH high AS (
    SELECT *, lag(event_date) OVER (PARTITION BY province ORDER BY event_date) IS DISTINCT FROM event_date - 1 AS begins
    FROM (${daily_event_scores})
    WHERE risk_score >= 0.70
),
dated AS (
    SELECT *, max(if(begins, event_date, NULL)) OVER (PARTITION BY province ORDER BY event_date) AS first_date FROM high
)
SELECT province, first_date, max(event_date) AS last_date, count(*)::INTEGER AS day_count,
    max(risk_score) AS peak_score,
    first(event_date ORDER BY risk_score DESC, event_date) AS peak_date,
    sum(flood_events)::BIGINT AS flood_events, bool_or(is_newest) AS ongoing
FROM dated
GROUP BY province, first_date
