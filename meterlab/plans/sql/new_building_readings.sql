SELECT coalesce(building_id::VARCHAR, 'Total') AS building, count(*) AS reading_count
FROM {{delivered_readings}} JOIN {{delivered_buildings}} USING (building_id)
WHERE meter_reading > 0 AND year_built >= 2016
GROUP BY ROLLUP (building_id)
