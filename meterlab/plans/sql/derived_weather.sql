-- The enclosing statement's observations with humidity and wind components.
SELECT * REPLACE (CASE WHEN isfinite(rel_humidity) THEN rel_humidity END AS rel_humidity)
FROM (
    SELECT *,
        100 * pow(10, 7.5 * dew_temperature / (237.3 + dew_temperature))
            / pow(10, 7.5 * air_temperature / (237.3 + air_temperature)) AS rel_humidity,
        if(wind_direction = 0, 0, cos(radians(wind_direction))) AS wind_direction_x,
        if(wind_direction = 0, 0, sin(radians(wind_direction))) AS wind_direction_y
    FROM observations
)
