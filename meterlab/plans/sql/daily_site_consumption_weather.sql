WITH consumption AS (
    SELECT site_id, meter, ts::DATE AS day, count(*) AS reading_count, avg(meter_reading) AS mean_reading
    FROM {{converted_readings}} WHERE meter_reading > 0 AND meter BETWEEN 0 AND 3 GROUP BY ALL
),
observations AS {{weather_linear_fill}},
weather AS (
    SELECT site_id, ts::DATE AS day, avg(air_temperature) AS mean_temperature, avg(rel_humidity) AS mean_humidity
    FROM {{derived_weather}} GROUP BY ALL
)
SELECT consumption.*, mean_temperature, mean_humidity FROM consumption LEFT JOIN weather USING (site_id, day)
