WITH register AS {{delivered_buildings}},
scaler AS (
    SELECT meter, feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS std
    FROM (SELECT *, hour(ts) AS hour FROM meter_readings LEFT JOIN register USING (building_id))
    UNPIVOT (x FOR feature IN (hour, square_feet, year_built, floor_count))
    GROUP BY ALL
),
cells AS (
    SELECT row_id, meter, feature, x
    FROM (SELECT *, hour(ts) AS hour FROM scoring_rows LEFT JOIN register USING (building_id))
    UNPIVOT (x FOR feature IN (hour, square_feet, year_built, floor_count))
)
SELECT * FROM (SELECT row_id, meter, feature, (x - mean) / std AS z FROM cells LEFT JOIN scaler USING (meter, feature))
PIVOT (max(z) FOR feature IN ('hour', 'square_feet', 'year_built', 'floor_count'))
