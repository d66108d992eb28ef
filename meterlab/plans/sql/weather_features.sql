WITH observations AS {{delivered_weather}}
SELECT site_id, ts, rel_humidity, wind_direction_x, wind_direction_y FROM {{derived_weather}}
