-- Every snapshot with its features, which are null unless it is a FeatureCollection.
WITH parsed AS (SELECT path, if(json_valid(content), content, 'null')::JSON AS document FROM (${snapshot_names})),
listed AS (SELECT *, json_extract(document, '$.features[*]') AS items FROM parsed)
SELECT path,
    if(json_type(document, '$.crs.properties.name') = 'VARCHAR', document ->> '$.crs.properties.name', NULL)
        AS crs_name,
    CASE
        WHEN (document ->> '$.type') = 'FeatureCollection'
            AND json_type(document, '$.features') = 'ARRAY'
            AND len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
        THEN items
    END AS features
FROM listed
