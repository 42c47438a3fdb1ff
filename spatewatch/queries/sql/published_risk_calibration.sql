SELECT if(published_score IS NULL, -1, least(greatest(floor(published_score * 10), 0), 9))::INTEGER AS score_band,
    count(*) AS reading_count, sum(is_flood)::BIGINT AS flood_events, avg(is_flood) AS flood_rate,
    avg(published_score) AS mean_score, count(DISTINCT province) AS province_count
FROM (${readings_with_published_risk})
GROUP BY ALL
