WITH hourly AS (SELECT 0 AS scope, * FROM {{weather_hourly_grid}})
SELECT * FROM (SELECT site_id, ts, measure, cubic FROM {{interpolated_hours}})
PIVOT (max(cubic) FOR measure IN ('air_temperature', 'dew_temperature', 'sea_level_pressure'))
