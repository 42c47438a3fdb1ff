WITH scores AS (SELECT * FROM (${latest_recent_records}) WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT province, risk_score, flood_rate, lon, lat, risk_pct, risk_label,
    try_cast(round_even(4500 + 18000 * risk_score, 0) AS INTEGER) AS radius_m,
    try_cast(round_even(160 + 90 * risk_score, 0) AS INTEGER) AS alpha,
    try_cast(round_even(110 + 120 * risk_score, 0) AS INTEGER) AS border,
    r, g, b, avg(lon) OVER () AS center_lon, avg(lat) OVER () AS center_lat
FROM (${coloured_scores})
