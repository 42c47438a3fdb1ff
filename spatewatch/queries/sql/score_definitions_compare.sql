WITH readings AS (${valid_readings}),
asked AS (SELECT DATE '2025-10-01' AS first_day, DATE '2025-10-31' AS last_day),
effective AS (${effective_window}),
by_batch AS (
    SELECT province, risk_score AS batch_score,
        row_number() OVER (ORDER BY risk_score DESC, province)::INTEGER AS batch_rank
    FROM (${province_risk_run})
    WHERE risk_score IS NOT NULL
),
by_events AS (
    SELECT province, avg(event_risk_score) AS event_score,
        row_number() OVER (ORDER BY avg(event_risk_score) DESC, province)::INTEGER AS event_rank
    FROM (${scored_events}) JOIN effective ON event_date BETWEEN window_start AND window_end
    WHERE event_risk_score IS NOT NULL
    GROUP BY province
)
SELECT province, batch_score, event_score, batch_rank, event_rank,
    CASE
        WHEN batch_score >= 0.70 AND event_score >= 0.70 THEN 'both'
        WHEN batch_score >= 0.70 THEN 'batch'
        WHEN event_score >= 0.70 THEN 'events'
        ELSE 'neither'
    END AS high_in
FROM by_batch FULL JOIN by_events USING (province)
