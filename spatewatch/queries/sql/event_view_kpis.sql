SELECT event_date, sum(sample_count)::BIGINT AS event_count, ${headline_figures}
FROM (${daily_event_scores})
GROUP BY event_date
