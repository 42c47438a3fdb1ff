SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, path, modified_at,
    count(*) OVER (PARTITION BY folder) AS snapshot_count,
    row_number() OVER (ORDER BY modified_at DESC, path DESC) = 1 AS newest_overall
FROM (${snapshot_names})
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path DESC) = 1
