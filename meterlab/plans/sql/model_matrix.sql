WITH complete_rows AS {{complete_training_rows}},
state AS {{fitted_encoder}},
coded AS (
    SELECT r.* REPLACE (coalesce(u.value, rare.value, d.value) AS primary_use, coalesce(c.value, d.value) AS country)
    FROM complete_rows r
    JOIN state d ON d.meter = r.meter AND d.kind = 'default'
    LEFT JOIN state u ON u.meter = r.meter AND u.kind = 'code' AND u.feature = 'primary_use' AND u.label = r.primary_use
    LEFT JOIN state rare ON rare.meter = r.meter AND rare.feature = 'primary_use' AND rare.label = 'Rare'
    LEFT JOIN state c ON c.meter = r.meter AND c.kind = 'code' AND c.feature = 'country' AND c.label = r.country
),
scaled AS (
    SELECT row_id, meter, split, target, feature, (x - m.value) / s.value AS z
    FROM (FROM coded UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (row_id, meter, split, target)))))
    JOIN (FROM state WHERE kind = 'mean') m USING (meter, feature)
    JOIN (FROM state WHERE kind = 'std') s USING (meter, feature)
)
SELECT * FROM scaled PIVOT (
    max(z) FOR feature IN (
        'air_temperature', 'rel_humidity', 'sea_level_pressure', 'wind_speed', 'wind_direction_x', 'wind_direction_y',
        'primary_use', 'square_feet', 'year_built', 'missing_year', 'country', 'dayofyear', 'hour', 'is_weekend',
        'is_holiday'
    )
)
