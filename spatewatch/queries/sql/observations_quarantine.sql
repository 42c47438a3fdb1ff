WITH judged AS (
    SELECT row_id, list_filter([
        if(observed_at IS NULL, 'bad_date', NULL),
        if(rainfall_mm IS NULL, 'bad_rainfall', NULL),
        if(water_level_m IS NULL, 'bad_water_level', NULL),
        if(is_flood IS NULL, 'bad_flag', NULL),
        if(humidity_percent IS NULL, 'bad_humidity', NULL),
        if(lon IS NULL, 'no_centroid', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM (${parsed_observations}) LEFT JOIN province_centroids USING (province)
)
SELECT row_id, source_path, reasons, reasons[1] IN ('bad_humidity', 'no_centroid') AS valid_reading,
    date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood
FROM observations JOIN judged USING (row_id)
WHERE len(reasons) > 0
