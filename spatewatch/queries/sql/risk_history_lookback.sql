SELECT * FROM (${risk_records}) WHERE detected_at >= TIMESTAMPTZ '2025-08-03 00:00:00+00'
