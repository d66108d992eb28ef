WITH meters AS (
    SELECT 'meter_readings' AS table_name, building_id, meter FROM meter_readings
    UNION ALL SELECT 'scoring_rows', building_id, meter FROM scoring_rows
),
weather AS (
    SELECT 'weather_history' AS table_name, * FROM weather_history
    UNION ALL SELECT 'weather_forecast', * FROM weather_forecast
),
checks AS (
    SELECT * FROM (
        SELECT table_name, building_id IN (SELECT building_id FROM buildings) AS building_id,
            meter BETWEEN 0 AND 3 AS meter
        FROM meters
    ) UNPIVOT INCLUDE NULLS (holds FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL
    SELECT * FROM (
        SELECT table_name, site_id IN (SELECT site_id FROM sites) AS site_id,
            if(isnan(air_temperature), NULL, air_temperature) BETWEEN -95 AND 95 AS air_temperature,
            if(isnan(dew_temperature), NULL, dew_temperature) BETWEEN -95 AND 95 AS dew_temperature,
            if(isnan(sea_level_pressure), NULL, sea_level_pressure) BETWEEN 800 AND 1100 AS sea_level_pressure,
            if(isnan(wind_speed), NULL, wind_speed) >= 0 AS wind_speed,
            if(isnan(wind_direction), NULL, wind_direction) BETWEEN 0 AND 360 AS wind_direction
        FROM weather
    ) UNPIVOT INCLUDE NULLS (holds FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations,
    violations = 0 AND checked > 0 AS passed
FROM checks
GROUP BY table_name, column_name
