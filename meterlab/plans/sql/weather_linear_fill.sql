WITH hourly AS (SELECT 0 AS scope, * FROM {{weather_hourly_grid}})
SELECT * FROM (SELECT site_id, ts, measure, linear FROM {{interpolated_hours}})
PIVOT (
    max(linear)
    FOR measure IN ('air_temperature', 'dew_temperature', 'sea_level_pressure', 'wind_direction', 'wind_speed')
)
