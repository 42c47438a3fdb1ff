SELECT * EXCLUDE (flood_rate)
FROM (
    SELECT province, count(DISTINCT path) AS file_count, ${reading_figures}
    FROM (${csv_files_ingest})
    GROUP BY province
)
