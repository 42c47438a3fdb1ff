SELECT features.* EXCLUDE (path, feature_no, x, y, crs_name), lon, lat, path
FROM (${snapshot_features_read}) AS features
LEFT JOIN (SELECT path, feature_no, lon, lat FROM (${snapshot_points_wgs84})) USING (path, feature_no)
ANTI JOIN risk_history USING (source_dataset, province, detected_at)
WHERE path IN (SELECT path FROM (${snapshot_files_check}) WHERE status = 'ok')
    AND source_dataset IS NOT NULL AND province IS NOT NULL AND detected_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_dataset, province, detected_at ORDER BY path, feature_no) = 1
