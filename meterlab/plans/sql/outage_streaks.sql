WITH hourly AS (
    SELECT building_id, meter, ts, max(meter_reading) AS x FROM {{delivered_readings}}
    WHERE meter_reading IS NOT NULL AND ts = date_trunc('hour', ts) GROUP BY ALL
),
hours AS (
    SELECT building_id, meter, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM hourly GROUP BY building_id, meter
),
idle AS (
    SELECT building_id, meter, ts, if(x IS NULL, 'absent', 'zero') AS kind,
        ts - to_hours(row_number() OVER (PARTITION BY building_id, meter, x IS NULL ORDER BY ts)) AS run
    FROM hours LEFT JOIN hourly USING (building_id, meter, ts)
    WHERE x IS NULL OR x = 0
)
SELECT building_id, meter, min(ts) AS first_ts, max(ts) AS last_ts, kind, count(*) AS hours
FROM idle
GROUP BY building_id, meter, kind, run
