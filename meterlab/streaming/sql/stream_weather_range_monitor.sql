WITH bounds AS (
    SELECT * FROM (VALUES
        ('air_temperature', -95, 95),
        ('dew_temperature', -95, 95),
        ('sea_level_pressure', 800, 1100),
        ('wind_speed', 0, NULL),
        ('wind_direction', 0, 360)
    ) rules(measure, low, high)
)
SELECT site_id, measure, count(*) AS row_count, count(*) - count(x) AS missing_count,
    count(*) FILTER (x < low OR x > high) AS violations, max(ts) FILTER (x < low OR x > high) AS last_violation_ts
FROM (FROM {{delivered_weather}} UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (site_id, ts)))))
JOIN bounds USING (measure)
GROUP BY ALL
