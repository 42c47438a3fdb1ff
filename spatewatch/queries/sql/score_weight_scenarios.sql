WITH weighted AS (
    SELECT province, flood_rate, unnest([
        {scenario: 'default', total: risk_score},
        {scenario: 'equal', total: (water + rainfall + flood_rate + humidity) / 4},
        {scenario: 'no_water', total: (0.3 * rainfall + 0.2 * flood_rate + 0.1 * humidity) / 0.6},
        {scenario: 'no_rainfall', total: (0.4 * water + 0.2 * flood_rate + 0.1 * humidity) / 0.7},
        {scenario: 'no_flood_rate', total: (0.4 * water + 0.3 * rainfall + 0.1 * humidity) / 0.8},
        {scenario: 'no_humidity', total: (0.4 * water + 0.3 * rainfall + 0.2 * flood_rate) / 0.9}
    ], recursive := true)
    FROM (${monthly_scores})
    WHERE lon IS NOT NULL AND risk_score IS NOT NULL
),
ranked AS (
    SELECT scenario, province, least(total, 1) AS risk_score,
        row_number() OVER (
            PARTITION BY scenario ORDER BY least(total, 1) DESC, flood_rate DESC, province
        )::INTEGER AS risk_rank
    FROM weighted
)
SELECT ranked.*, usual.risk_rank - ranked.risk_rank AS places_gained, ranked.risk_score >= 0.70 AS high_risk
FROM ranked JOIN ranked AS usual ON usual.province = ranked.province AND usual.scenario = 'default'
