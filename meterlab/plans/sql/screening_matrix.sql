WITH fitting AS (
    SELECT * FROM {{training_table_build}} JOIN {{holdout_split}} USING (row_id, meter)
    WHERE meter = 0 AND split = 'train'
),
grouped AS (
    SELECT *, if(is_frequent OR primary_use IS NULL, primary_use, 'Rare') AS grouped_use
    FROM fitting LEFT JOIN {{frequent_uses}} USING (meter, primary_use)
)
SELECT row_id, meter_reading, site_id, building_id,
    air_temperature, dew_temperature, rel_humidity, sea_level_pressure, wind_speed, wind_direction_x, wind_direction_y,
    use_code AS primary_use, square_feet, year_built, missing_year, country_code AS country,
    dayofyear, month, hour, dayofweek, is_weekend, is_holiday
FROM grouped
LEFT JOIN (SELECT grouped_use, avg(meter_reading) AS use_code FROM grouped GROUP BY ALL) USING (grouped_use)
LEFT JOIN (SELECT country, avg(meter_reading) AS country_code FROM grouped GROUP BY ALL) USING (country)
