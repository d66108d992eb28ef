SELECT building_id, count(*) AS reading_count, count(meter_reading) AS value_count
FROM {{delivered_readings}}
GROUP BY building_id
