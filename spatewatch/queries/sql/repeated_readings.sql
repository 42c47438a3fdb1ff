SELECT min(row_id) AS first_row_id, observed_at, province, count(*) AS copies,
    count(DISTINCT source_path) AS source_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (${valid_readings})
GROUP BY observed_at, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood
HAVING count(*) > 1
