SELECT ${headline_figures} FROM (${latest_recent_records})
