-- An order of risk records that puts the one that counts first.
detected_at DESC NULLS LAST,
event_end DESC NULLS LAST,
risk_score DESC NULLS LAST,
sample_count DESC NULLS LAST,
flood_events DESC NULLS LAST,
flood_rate DESC NULLS LAST,
rainfall_mm_mean DESC NULLS LAST,
water_level_m_mean DESC NULLS LAST,
temperature_c_mean DESC NULLS LAST,
humidity_percent_mean DESC NULLS LAST,
event_start DESC NULLS LAST,
source_dataset DESC NULLS LAST,
lon DESC NULLS LAST,
lat DESC NULLS LAST
