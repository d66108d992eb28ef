SELECT building_id, meter, count(*) AS extreme_count, min(ts) AS first_ts, max(ts) AS last_ts,
    max(meter_reading) AS max_reading
FROM {{converted_readings}}
WHERE meter_reading > 1e6
GROUP BY ALL
