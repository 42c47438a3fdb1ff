WITH records AS (
    SELECT *,
        sample_count IS NULL OR flood_events IS NULL OR sample_count < 1 OR flood_events < 0
            OR flood_events > sample_count AS has_bad_counts
    FROM (${risk_records})
)
SELECT unnest([
    {check_name: 'no_province', failing_rows: count(*) FILTER (province IS NULL)},
    {check_name: 'unknown_province', failing_rows: count(province) FILTER (
        province NOT IN (SELECT province FROM province_centroids)
    )},
    {check_name: 'no_time', failing_rows: count(*) FILTER (detected_at IS NULL)},
    {check_name: 'no_score', failing_rows: count(*) FILTER (risk_score IS NULL)},
    {check_name: 'score_range', failing_rows: count(*) FILTER (risk_score < 0 OR risk_score > 1)},
    {check_name: 'bad_counts', failing_rows: count(*) FILTER (has_bad_counts)},
    {check_name: 'bad_rate', failing_rows: count(*) FILTER (
        NOT has_bad_counts AND (flood_rate IS NULL OR abs(flood_rate - flood_events / sample_count) > 1e-9)
    )},
    {check_name: 'bad_window', failing_rows: count(*) FILTER (
        event_start IS NULL OR event_end IS NULL OR event_start > event_end
    )},
    {check_name: 'bad_geometry', failing_rows: count(*) FILTER (
        lon IS NULL OR lat IS NULL OR lon < 97 OR lon > 106 OR lat < 5 OR lat > 21
    )}
], recursive := true), count(*) AS total_rows
FROM records
