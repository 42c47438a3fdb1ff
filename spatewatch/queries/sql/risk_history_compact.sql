SELECT *, count(*) OVER same_record AS versions
FROM (${risk_records})
WINDOW same_record AS (PARTITION BY source_dataset, province, event_start, event_end)
QUALIFY row_number() OVER (same_record ORDER BY ${newest_first}) = 1
