WITH hourly AS (SELECT 0 AS scope, * FROM {{weather_hourly_grid}})
SELECT * EXCLUDE scope FROM {{repaired_hours}}
