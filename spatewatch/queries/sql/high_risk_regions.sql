WITH RECURSIVE high AS (SELECT * FROM (${daily_event_scores}) WHERE risk_score >= 0.70),
links AS (
    SELECT event_date, here.province, there.province AS neighbour
    FROM high AS here JOIN high AS there USING (event_date)
    WHERE 6371 * acos(least(1,
        sin(radians(here.lat)) * sin(radians(there.lat))
        + cos(radians(here.lat)) * cos(radians(there.lat)) * cos(radians(here.lon - there.lon))
    )) <= 150
),
reach(event_date, origin, province) AS (
    SELECT event_date, province, province FROM high
    UNION
    SELECT event_date, origin, neighbour FROM reach JOIN links USING (event_date, province)
),
regions AS (
    SELECT event_date, origin AS province, min(reach.province) AS region, count(*)::INTEGER AS region_size,
        sum(flood_events)::BIGINT AS region_flood_events
    FROM reach JOIN high USING (event_date, province)
    GROUP BY event_date, origin
)
SELECT event_date, province, risk_score, region, region_size, region_flood_events
FROM high JOIN regions USING (event_date, province)
