WITH readings AS (SELECT *, ts::DATE AS day FROM {{delivered_readings}}),
days AS (
    SELECT building_id, meter, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY building_id, meter
)
SELECT building_id, meter, day, count(meter_reading) AS reading_count, avg(meter_reading) AS mean_reading
FROM days LEFT JOIN readings USING (building_id, meter, day)
GROUP BY ALL
