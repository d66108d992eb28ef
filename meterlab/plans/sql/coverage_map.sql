WITH hourly AS (SELECT building_id, meter, ts, max(meter_reading) AS x FROM {{delivered_readings}} GROUP BY ALL),
series AS (SELECT building_id, unnest([0, 1, 2, 3]) AS meter FROM (SELECT DISTINCT building_id FROM meter_readings)),
cells AS (SELECT *, unnest((SELECT list(ts) FROM {{history_hours}})) AS ts FROM series)
SELECT meter, building_id, ts::DATE AS day,
    string_agg(CASE WHEN x > 0 THEN '+' WHEN x = 0 THEN '0' WHEN x < 0 THEN '-' ELSE '.' END, '' ORDER BY ts) AS states
FROM cells LEFT JOIN hourly USING (building_id, meter, ts)
GROUP BY ALL
