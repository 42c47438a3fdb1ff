WITH readings AS (${valid_readings}),
asked AS (SELECT DATE '2025-10-01' AS first_day, DATE '2025-10-31' AS last_day),
effective AS (${effective_window}),
run_readings AS (
    SELECT 1 AS run, 300 AS minimum, *
    FROM readings JOIN effective ON obs_date BETWEEN window_start AND window_end
),
names AS (SELECT province, count(*) AS sample_count FROM run_readings GROUP BY province)
SELECT
    province,
    names.sample_count,
    CASE
        WHEN names.sample_count < 300 THEN 'too_few'
        WHEN lon IS NULL THEN 'no_centroid'
        ELSE 'published'
    END AS outcome,
    0.40 * water AS water_term,
    0.30 * rainfall AS rainfall_term,
    0.20 * flood_rate AS flood_term,
    0.10 * humidity AS humidity_term,
    risk_score
FROM names LEFT JOIN (${run_scores}) USING (province)
