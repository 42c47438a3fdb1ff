-- The window of a relation named "asked", or the newest week of "readings" if it holds none of them.
WITH facts AS (
    SELECT *,
        (SELECT max(obs_date) FROM readings) AS newest,
        EXISTS (SELECT 1 FROM readings WHERE obs_date BETWEEN first_day AND last_day) AS has_readings
    FROM asked
)
SELECT
    if(has_readings OR newest IS NULL, first_day, newest - 6) AS window_start,
    if(has_readings OR newest IS NULL, last_day, newest) AS window_end
FROM facts
