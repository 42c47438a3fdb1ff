WITH metrics(metric, place) AS (
    VALUES ('rainfall_mm', 1), ('water_level_m', 2), ('temperature_c', 3), ('humidity_percent', 4)
),
measured AS (
    SELECT unnest([1, 2, 3, 4]) AS place, unnest([rainfall_mm, water_level_m, temperature_c, humidity_percent]) AS value
    FROM (${scored_events})
),
bounded AS (
    SELECT metric, value, min(value) OVER (PARTITION BY metric) AS low, max(value) OVER (PARTITION BY metric) AS high
    FROM metrics LEFT JOIN measured USING (place)
)
SELECT metric, count(value) AS value_count, low AS min_value, high AS max_value,
    count(*) FILTER (value = low) AS at_min, count(*) FILTER (value = high) AS at_max,
    coalesce(high - low, 0) < 1e-9 AS is_flat
FROM bounded
GROUP BY metric, low, high
