WITH positive AS (SELECT meter, meter_reading AS x FROM {{converted_readings}} WHERE meter_reading > 0),
samples AS (
    SELECT 'under_1000' AS series, 40 AS n, x FROM positive WHERE x < 1000
    UNION ALL SELECT 'electricity', 200, x FROM positive WHERE meter = 0
    UNION ALL SELECT 'electricity_log', 50, ln(1 + x) FROM positive WHERE meter = 0
)
SELECT * RENAME (series AS histogram) FROM {{equal_width_bins}}
