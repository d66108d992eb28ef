WITH samples AS (
    SELECT column_name AS series, if(table_name = 'buildings', 50, 40) AS n, x
    FROM {{measured_values}} WHERE table_name <> 'meter_readings'
)
SELECT * RENAME (series AS column_name) FROM {{equal_width_bins}}
