SELECT *
FROM (${risk_history_lookback})
QUALIFY row_number() OVER (PARTITION BY province ORDER BY ${newest_first}) = 1
