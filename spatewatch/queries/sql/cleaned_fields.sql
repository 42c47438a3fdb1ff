-- The seven text fields of a relation named "delivered", typed; null where unreadable.
WITH stripped AS (
    SELECT *, list_transform(
        [date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood],
        lambda text: regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    ) AS texts
    FROM delivered
),
typed AS (
    SELECT *,
        regexp_extract(
            texts[1], '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)(?:Z|[+-]\d\d:\d\d)?)?$',
            ['day', 'clock']
        ) AS parts,
        list_transform(texts[3:], lambda text: CASE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE)
        END) AS numbers
    FROM stripped
),
dated AS (
    SELECT *,
        CASE WHEN year(try_cast(parts.day AS DATE)) BETWEEN 1678 AND 2261 THEN try_cast(parts.day AS DATE) END
            AS obs_date
    FROM typed
)
SELECT
    * EXCLUDE (date, texts, parts, numbers) REPLACE (
        CASE
            WHEN coalesce(province, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None') THEN 'nan'
            ELSE texts[2]
        END AS province,
        numbers[1] AS rainfall_mm,
        numbers[2] AS water_level_m,
        numbers[3] AS temperature_c,
        numbers[4] AS humidity_percent,
        (numbers[5] >= 1)::INTEGER AS is_flood
    ),
    numbers[5] AS flag_number,
    obs_date + coalesce(try_cast(parts.clock AS TIME), TIME '00:00:00') AS observed_at
FROM dated
