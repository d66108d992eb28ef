-- Every value of every measured column, nulls included.
SELECT 'meter_readings' AS table_name, 'meter_reading' AS column_name, meter_reading AS x FROM {{delivered_readings}}
UNION ALL
SELECT 'weather_history', column_name, x
FROM {{delivered_weather}} UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (site_id, ts))))
UNION ALL
SELECT 'buildings', column_name, x
FROM {{delivered_buildings}} UNPIVOT INCLUDE NULLS (x FOR column_name IN (square_feet, year_built, floor_count))
