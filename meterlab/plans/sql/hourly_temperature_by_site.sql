WITH clocks AS (
    SELECT 'utc' AS clock, * FROM {{delivered_weather}} WHERE site_id IN (SELECT site_id FROM sites)
    UNION ALL SELECT 'local', * FROM {{local_weather}}
),
profiles AS (
    SELECT site_id, clock, hour(ts)::INTEGER AS hour, avg(air_temperature) AS mean_temperature
    FROM clocks WHERE air_temperature IS NOT NULL GROUP BY ALL
)
SELECT *, max(mean_temperature) OVER (PARTITION BY site_id, clock) - mean_temperature <= 1e-9 AS is_peak FROM profiles
