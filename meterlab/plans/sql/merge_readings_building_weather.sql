WITH weather AS (SELECT site_id, ts, avg(COLUMNS(* EXCLUDE (site_id, ts))) FROM {{local_weather}} GROUP BY site_id, ts)
SELECT row_id, site_id, building_id, meter, ts, meter_reading, primary_use, square_feet, year_built,
    air_temperature, dew_temperature, sea_level_pressure, wind_direction, wind_speed
FROM {{delivered_readings}}
LEFT JOIN {{delivered_buildings}} USING (site_id, building_id)
LEFT JOIN weather USING (site_id, ts)
