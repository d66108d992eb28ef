SELECT site_id, meter, ts::DATE AS day, count(*) AS reading_count, avg(meter_reading) AS mean_reading,
    max(meter_reading) AS max_reading
FROM {{converted_readings}}
WHERE meter_reading > 0 AND meter BETWEEN 0 AND 3
GROUP BY ALL
