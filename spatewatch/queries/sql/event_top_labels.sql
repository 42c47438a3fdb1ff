WITH scores AS (SELECT * FROM (${daily_event_scores}) WHERE is_newest)
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, province)::INTEGER AS label_rank,
    province, risk_score, province || ' (' || risk_label || ')' AS label, lon, lat, r, g, b
FROM (${coloured_scores})
QUALIFY label_rank <= 5
