SELECT * FROM snapshot_files
WHERE starts_with(string_split(path, '/')[-1], 'flood_risk_') AND ends_with(path, '.geojson')
