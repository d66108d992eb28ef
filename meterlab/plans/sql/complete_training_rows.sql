-- The rows of the training table that have all model features, with their set and target.
SELECT * FROM (
    SELECT row_id, meter, split, ln(1 + meter_reading) AS target,
        air_temperature, rel_humidity, sea_level_pressure, wind_speed, wind_direction_x, wind_direction_y,
        primary_use, square_feet, year_built, missing_year, country, dayofyear, hour, is_weekend, is_holiday
    FROM {{training_table_build}} JOIN {{holdout_split}} USING (row_id, meter)
)
WHERE COLUMNS(*) IS NOT NULL
