WITH days AS (SELECT obs_date, count(*) AS readings FROM (${valid_readings}) GROUP BY obs_date),
typed AS (
    SELECT *,
        coalesce(start_date != '' AND end_date != '', false) AS is_dated,
        list_transform([start_date, end_date], lambda text: CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001' THEN try_cast(text AS DATE)
        END) AS dates
    FROM run_requests
),
asked AS (
    SELECT request_id, if(is_dated, dates[1], run_date - 7) AS first_day, if(is_dated, dates[2], run_date) AS last_day,
        (SELECT max(obs_date) FROM days) AS newest
    FROM typed
),
judged AS (
    SELECT *, CASE
        WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
        WHEN first_day > last_day THEN 'reversed'
        WHEN EXISTS (SELECT 1 FROM days WHERE obs_date BETWEEN first_day AND last_day) THEN 'as_asked'
        WHEN newest IS NULL THEN 'no_data'
        ELSE 'fallback'
    END AS status
    FROM asked
),
effective AS (
    SELECT request_id, status,
        CASE status WHEN 'as_asked' THEN first_day WHEN 'fallback' THEN newest - 6 END AS window_start,
        CASE status WHEN 'as_asked' THEN last_day WHEN 'fallback' THEN newest END AS window_end
    FROM judged
)
SELECT *, (SELECT sum(readings)::BIGINT FROM days WHERE obs_date BETWEEN window_start AND window_end) AS records_used
FROM effective
