SELECT meter, building_id, meter_type, row_number() OVER (PARTITION BY meter ORDER BY min(row_id)) - 1 AS position,
    count(*) OVER (PARTITION BY meter) AS building_count
FROM meter_readings JOIN {{meter_names}} USING (meter)
GROUP BY meter, building_id, meter_type
