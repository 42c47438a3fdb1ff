-- Every logged selection with the summary rows of its day, marking those that it selects.
WITH offered AS (
    SELECT max(event_date) AS newest,
        if(count(DISTINCT observed_at::TIME) > 1, list(DISTINCT event_hour ORDER BY event_hour), []) AS options
    FROM (${scored_events})
),
filled AS (
    SELECT DISTINCT view_id, selected_location, max_points,
        coalesce(selected_date, (SELECT newest FROM offered)) AS view_date,
        (SELECT options FROM offered) AS options,
        coalesce(selected_hours, (SELECT options FROM offered)) AS listed
    FROM view_requests
),
views AS (
    SELECT *, list_filter(
        listed, lambda one, place: list_contains(options, one) AND list_position(listed, one) = place
    ) AS chosen
    FROM filled
)
SELECT *,
    coalesce(selected_location, 'All locations') IN ('All locations', province)
        AND (len(chosen) = 0 OR list_contains(chosen, event_hour))
        AND province IS NOT NULL AS is_selected
FROM views LEFT JOIN (${event_hour_summary}) ON event_date = view_date
