SELECT *, count(*) OVER same_pair AS rows_seen
FROM (${risk_records})
WHERE source_dataset IS NOT NULL AND province IS NOT NULL AND detected_at IS NOT NULL
WINDOW same_pair AS (PARTITION BY source_dataset, province)
QUALIFY row_number() OVER (same_pair ORDER BY ${newest_first}) = 1
