WITH served AS (
    SELECT *, x AS lon, y AS lat
    FROM (${snapshot_features_read}) JOIN (${snapshot_newest_per_folder}) USING (path)
    WHERE path IN (SELECT path FROM (${snapshot_files_check}) WHERE status = 'ok')
),
latest AS (SELECT * FROM served QUALIFY row_number() OVER (PARTITION BY path, province ORDER BY ${newest_first}) = 1)
SELECT folder, path, province,
    row_number() OVER (
        PARTITION BY path ORDER BY risk_score DESC NULLS LAST, flood_rate DESC NULLS LAST, province NULLS LAST
    )::INTEGER AS risk_rank,
    risk_score, flood_rate, sample_count, detected_at
FROM latest
