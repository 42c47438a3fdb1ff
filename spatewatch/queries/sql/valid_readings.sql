SELECT *
FROM (${parsed_observations})
WHERE observed_at IS NOT NULL AND rainfall_mm IS NOT NULL AND water_level_m IS NOT NULL AND is_flood IS NOT NULL
