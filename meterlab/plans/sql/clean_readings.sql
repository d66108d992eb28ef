SELECT row_id, site_id, building_id, meter, ts, meter_reading
FROM {{normalize_readings}}
WHERE meter_reading > 0
    AND building_id NOT IN (SELECT building_id FROM {{delivered_buildings}} WHERE year_built >= 2016)
