WITH mapped AS (
    SELECT *, [water_level_m, rainfall_mm, humidity_percent, temperature_c] AS metrics FROM (${scored_events})
),
bounds AS (
    SELECT [min(water_level_m), min(rainfall_mm), min(humidity_percent), min(temperature_c)] AS low,
        [max(water_level_m), max(rainfall_mm), max(humidity_percent), max(temperature_c)] AS high
    FROM mapped
    WHERE event_date < DATE '2025-10-01'
),
arriving AS (
    SELECT *, (SELECT low FROM bounds) AS low, (SELECT high FROM bounds) AS high
    FROM mapped
    WHERE event_date >= DATE '2025-10-01'
),
scaled AS (
    SELECT *,
        [if(high[i] - low[i] >= 1e-9, (metrics[i] - low[i]) / (high[i] - low[i]), 0) FOR i IN [1, 2, 3, 4]] AS factors
    FROM arriving
),
weighted AS (
    SELECT *,
        0.42 * factors[1] + 0.30 * factors[2] + 0.15 * is_flood::DOUBLE + 0.08 * factors[3] + 0.05 * factors[4] AS total
    FROM scaled
)
SELECT row_id, observed_at, province, rainfall_mm, water_level_m, is_flood, least(total, 1) AS event_risk_score
FROM weighted
WHERE total >= 0.70
