WITH reported AS (
    SELECT province, obs_date AS day, count(*) AS readings, count(DISTINCT hour(observed_at)) AS hours
    FROM (${valid_readings})
    GROUP BY ALL
),
calendar AS (SELECT province, DATE '2025-09-01' + unnest(range(61))::INTEGER AS obs_date FROM province_centroids)
SELECT calendar.province, obs_date,
    coalesce(sum(readings) FILTER (day = obs_date), 0)::BIGINT AS reading_count,
    coalesce(sum(hours) FILTER (day = obs_date), 0)::INTEGER AS hours_reported,
    coalesce(sum(readings) FILTER (day >= obs_date - 7), 0)::BIGINT AS window_count,
    window_count >= 300 AS enough_samples,
    (obs_date - max(day))::INTEGER AS days_silent
FROM calendar LEFT JOIN reported ON reported.province = calendar.province AND day <= obs_date
GROUP BY calendar.province, obs_date
