WITH provinces AS (
    SELECT view_id, province, sum(risk_score * scored_count) / sum(scored_count) AS risk_score
    FROM (${selected_hours})
    WHERE is_selected
    GROUP BY ALL
)
SELECT view_id, count(province) AS provinces_monitored, avg(risk_score) AS avg_risk_score,
    count(*) FILTER (risk_score >= 0.70) AS high_risk_provinces,
    first(province ORDER BY risk_score DESC, province) FILTER (risk_score IS NOT NULL) AS top_province,
    max(risk_score) AS top_risk_score
FROM (SELECT DISTINCT view_id FROM view_requests) LEFT JOIN provinces USING (view_id)
GROUP BY view_id
