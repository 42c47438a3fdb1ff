WITH provinces AS (
    SELECT view_id, province,
        sum(risk_score * scored_count) / sum(scored_count) AS risk_score,
        sum(flood_events) / sum(event_count) AS flood_rate,
        sum(event_count)::BIGINT AS sample_count
    FROM (${selected_hours})
    WHERE is_selected
    GROUP BY ALL
)
SELECT view_id, province,
    row_number() OVER (
        PARTITION BY view_id ORDER BY risk_score DESC NULLS LAST, flood_rate DESC, province
    )::INTEGER AS risk_rank,
    risk_score, flood_rate, sample_count
FROM provinces
