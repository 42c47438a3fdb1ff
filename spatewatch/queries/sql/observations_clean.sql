SELECT row_id, observed_at, obs_date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood
FROM (${valid_readings})
