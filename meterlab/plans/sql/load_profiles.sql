SELECT building_id, meter, coalesce(weekday, -1)::INTEGER AS dayofweek, hour, count(*) AS reading_count,
    avg(meter_reading) AS mean_reading
FROM (SELECT *, isodow(ts) - 1 AS weekday, hour(ts)::INTEGER AS hour FROM {{delivered_readings}})
WHERE meter_reading IS NOT NULL
GROUP BY building_id, meter, hour, ROLLUP (weekday)
