WITH stored AS (
    SELECT ['normalized'] AS stages, 'meter' AS table_name, count(*) AS row_count, sum(meter_reading) AS value_sum
    FROM {{normalize_readings}}
    UNION ALL SELECT ['normalized'], 'weather', count(*), sum(air_temperature) FROM {{local_weather}}
    UNION ALL SELECT ['normalized'], 'building', count(*), sum(year_built) FROM {{delivered_buildings}}
    UNION ALL SELECT ['cleaned', 'featurized'], 'meter', count(*), sum(meter_reading) FROM {{clean_readings}}
    UNION ALL SELECT ['cleaned', 'featurized'], 'weather', count(*), sum(air_temperature) FROM {{weather_repair}}
    UNION ALL SELECT ['cleaned', 'featurized'], 'building', count(*), sum(year_built) FROM {{building_repair}}
    UNION ALL SELECT ['featurized'], 'training', count(*), sum(meter_reading) FROM {{training_table_build}}
)
SELECT unnest(stages) AS stage, table_name, row_count, value_sum FROM stored
