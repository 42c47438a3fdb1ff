WITH daily AS (${daily_event_scores})
SELECT today.event_date, today.province, today.sample_count, today.flood_rate, today.risk_score, today.risk_rank,
    yesterday.risk_rank AS previous_rank, yesterday.risk_score AS previous_score,
    yesterday.risk_rank - today.risk_rank AS places_gained
FROM daily AS today
LEFT JOIN daily AS yesterday ON yesterday.province = today.province AND yesterday.event_date = today.event_date - 1
