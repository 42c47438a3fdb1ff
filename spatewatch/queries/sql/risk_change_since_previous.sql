WITH runs AS (
    SELECT source_dataset, province, detected_at, max(risk_score) AS risk_score
    FROM risk_history
    WHERE source_dataset IS NOT NULL AND province IS NOT NULL AND detected_at IS NOT NULL AND isfinite(risk_score)
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(detected_at) OVER timeline AS previous_at, lag(risk_score) OVER timeline AS previous_score
    FROM runs
    WINDOW timeline AS (PARTITION BY source_dataset, province ORDER BY detected_at)
)
SELECT *, risk_score - previous_score AS score_change, CASE
    WHEN risk_score >= 0.70 AND (previous_score IS NULL OR previous_score < 0.70) THEN 'raised'
    WHEN risk_score < 0.70 AND previous_score >= 0.70 THEN 'cleared'
    ELSE 'none'
END AS alert
FROM paired
