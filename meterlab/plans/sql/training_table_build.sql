WITH timed AS (SELECT * FROM {{clean_readings}} JOIN {{meter_names}} USING (meter)),
observations AS {{weather_repair}}
SELECT row_id, site_id, building_id, meter, meter_type, ts, meter_reading,
    air_temperature, dew_temperature, rel_humidity, sea_level_pressure, wind_speed, wind_direction_x, wind_direction_y,
    primary_use, square_feet, year_built, missing_year,
    country, dayofyear, month, hour, dayofweek, is_weekend, is_holiday
FROM {{calendar_columns}}
LEFT JOIN {{derived_weather}} USING (site_id, ts)
LEFT JOIN (SELECT * EXCLUDE site_id FROM {{building_repair}}) USING (building_id)
