WITH publications AS (
    SELECT province, detected_at, epoch_us(detected_at) AS published_us, risk_score
    FROM (${risk_records})
    WHERE province IS NOT NULL AND detected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY province, detected_at ORDER BY ${newest_first}) = 1
),
readings AS (SELECT *, epoch_us(observed_at - INTERVAL 7 HOUR) AS taken_us FROM (${valid_readings})),
paired AS (
    SELECT readings.*, detected_at, risk_score, taken_us - published_us <= 2160 * 3600000000 AS is_recent
    FROM readings ASOF LEFT JOIN publications ON readings.province = publications.province AND taken_us >= published_us
)
SELECT row_id, observed_at, province, is_flood,
    if(is_recent, detected_at, NULL) AS published_at, if(is_recent, risk_score, NULL) AS published_score
FROM paired
