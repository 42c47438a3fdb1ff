WITH reports AS (
    SELECT *, coalesce(
        observed_at > lag(observed_at) OVER (PARTITION BY province ORDER BY observed_at) + INTERVAL 6 HOUR, true
    ) AS begins
    FROM (${valid_readings}) JOIN province_centroids USING (province)
    WHERE is_flood = 1
),
dated AS (
    SELECT *, max(if(begins, observed_at, NULL)) OVER (PARTITION BY province ORDER BY observed_at) AS started_at
    FROM reports
)
SELECT province, started_at, max(observed_at) AS ended_at, count(*) AS flood_readings,
    max(water_level_m) AS peak_water_level_m, max(rainfall_mm) AS peak_rainfall_mm
FROM dated
GROUP BY ALL
