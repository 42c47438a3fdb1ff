WITH readings AS (${valid_readings}),
asked AS (SELECT DATE '2025-10-01' AS first_day, DATE '2025-10-31' AS last_day),
effective AS (${effective_window}),
run_readings AS (
    SELECT 1 AS run, 300 AS minimum, *
    FROM readings JOIN effective ON obs_date BETWEEN window_start AND window_end
)
SELECT * FROM (${run_scores})
