SELECT path, feature_no, province, risk_score,
    CASE
        WHEN crs_name IS NULL OR crs_name LIKE '%CRS84' OR crs_name LIKE '%:4326' THEN 4326
        WHEN crs_name LIKE '%:3857' THEN 3857
    END AS source_srid,
    CASE source_srid WHEN 4326 THEN x WHEN 3857 THEN degrees(x / 6378137) END AS lon,
    CASE source_srid WHEN 4326 THEN y WHEN 3857 THEN degrees(2 * atan(exp(y / 6378137))) - 90 END AS lat
FROM (${snapshot_features_read})
WHERE x IS NOT NULL AND y IS NOT NULL
