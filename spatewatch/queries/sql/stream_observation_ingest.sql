SELECT raw.source_path, raw.received_at::DATE AS received_date,
    count(clean.row_id) AS clean_rows, count(*) - count(clean.row_id) AS quarantined_rows,
    count(*) FILTER (raw.received_at > observed_at + INTERVAL 48 HOUR) AS late_rows,
    coalesce(sum(clean.is_flood), 0)::BIGINT AS flood_events
FROM observations AS raw LEFT JOIN (${valid_readings}) AS clean ON clean.row_id = raw.row_id
GROUP BY ALL
