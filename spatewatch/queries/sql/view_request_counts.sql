WITH counted AS (
    SELECT view_id, view_date,
        CASE len(chosen)
            WHEN len(options) THEN 'All'
            WHEN 0 THEN 'None'
            ELSE array_to_string([printf('%02d', one) FOR one IN chosen], ', ')
        END AS hour_summary,
        coalesce(sum(event_count), 0)::BIGINT AS day_total,
        coalesce(sum(event_count) FILTER (is_selected), 0)::BIGINT AS selection_total,
        least(selection_total, greatest(coalesce(max_points, 15000), 1000), 60000) AS points_shown
    FROM (${selected_hours})
    GROUP BY view_id, view_date, chosen, options, max_points
)
SELECT *, CASE
    WHEN selection_total = 0 THEN NULL
    WHEN points_shown = selection_total THEN format('Showing {:,} event rows on map.', points_shown)
    ELSE format('Showing {:,} of {:,} event rows on map (downsampled).', points_shown, selection_total)
END AS caption
FROM counted
