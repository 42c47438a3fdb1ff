SELECT *, CASE
    WHEN max(detected_at) OVER (PARTITION BY province) < TIMESTAMPTZ '2025-10-25 00:00:00+00' THEN 'kept'
    WHEN min(detected_at) OVER (PARTITION BY province) >= TIMESTAMPTZ '2025-10-25 00:00:00+00' THEN 'inserted'
    ELSE 'updated'
END AS merge_action
FROM (${risk_records})
WHERE province IS NOT NULL AND detected_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY province ORDER BY ${newest_first}) = 1
