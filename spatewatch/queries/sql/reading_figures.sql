-- A select list: the figures of a group of readings.
count(*) AS sample_count,
sum(is_flood)::BIGINT AS flood_events,
sum(is_flood) / count(*) AS flood_rate,
avg(rainfall_mm) AS rainfall_mm_mean,
avg(water_level_m) AS water_level_m_mean,
avg(temperature_c) AS temperature_c_mean,
avg(humidity_percent) AS humidity_percent_mean,
min(obs_date) AS event_start,
max(obs_date) AS event_end
