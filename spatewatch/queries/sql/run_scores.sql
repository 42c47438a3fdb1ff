-- Scores the provinces of a relation named "run_readings" separately for each of its runs.
WITH totals AS (
    SELECT run, province, ${reading_figures}
    FROM run_readings
    GROUP BY run, province
    HAVING count(*) >= min(minimum)
),
scaled AS (
    SELECT *,
        CASE
            WHEN max(water_level_m_mean) OVER same_run - min(water_level_m_mean) OVER same_run < 1e-9 THEN 0
            ELSE (water_level_m_mean - min(water_level_m_mean) OVER same_run)
                / (max(water_level_m_mean) OVER same_run - min(water_level_m_mean) OVER same_run)
        END AS water,
        CASE
            WHEN max(rainfall_mm_mean) OVER same_run - min(rainfall_mm_mean) OVER same_run < 1e-9 THEN 0
            ELSE (rainfall_mm_mean - min(rainfall_mm_mean) OVER same_run)
                / (max(rainfall_mm_mean) OVER same_run - min(rainfall_mm_mean) OVER same_run)
        END AS rainfall,
        CASE
            WHEN max(humidity_percent_mean) OVER same_run - min(humidity_percent_mean) OVER same_run < 1e-9 THEN 0
            ELSE (humidity_percent_mean - min(humidity_percent_mean) OVER same_run)
                / (max(humidity_percent_mean) OVER same_run - min(humidity_percent_mean) OVER same_run)
        END AS humidity
    FROM totals
    WINDOW same_run AS (PARTITION BY run)
),
weighted AS (
    SELECT *, 0.40 * water + 0.30 * rainfall + 0.20 * flood_rate + 0.10 * humidity AS total FROM scaled
)
SELECT *, CASE WHEN total > 1 THEN 1 WHEN total < 0 THEN 0 ELSE total END AS risk_score
FROM weighted LEFT JOIN province_centroids USING (province)
