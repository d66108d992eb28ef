WITH halves AS {{request_halves}},
required AS (
    SELECT * FROM (VALUES
        ('meter', 1, 'building_id', NULL, NULL),
        ('meter', 2, 'meter', 0, 3),
        ('meter', 3, 'timestamp', NULL, NULL),
        ('weather', 1, 'site_id', NULL, NULL),
        ('weather', 2, 'timestamp', NULL, NULL),
        ('weather', 3, 'air_temperature', -95, 95),
        ('weather', 4, 'dew_temperature', -95, 95),
        ('weather', 5, 'sea_level_pressure', 800, 1100),
        ('weather', 6, 'wind_speed', 0, NULL),
        ('weather', 7, 'wind_direction', 0, 360)
    ) rules(half, place, column_name, low, high)
),
cells AS (
    SELECT *,
        number IS NOT NULL AND CASE column_name
            WHEN 'building_id' THEN NOT EXISTS (FROM buildings WHERE building_id = whole)
            WHEN 'site_id' THEN NOT EXISTS (FROM sites WHERE site_id = whole)
        END AS is_unknown
    FROM {{request_cells}}
),
problems AS (
    SELECT request_id, half, place, column_name,
        CASE
            WHEN bool_or(names IS NULL) THEN 'unreadable'
            WHEN NOT bool_or(list_contains(names, column_name)) THEN 'missing'
            WHEN bool_or(is_mistyped) THEN 'type'
            WHEN count(number) = 0 OR bool_or(number < low OR number > high OR is_unknown) THEN 'range'
        END AS problem
    FROM (SELECT request_id, half, json_keys(document) AS names FROM halves)
    JOIN required USING (half)
    LEFT JOIN cells USING (request_id, half, column_name)
    GROUP BY ALL
),
first_problems AS (
    SELECT * FROM problems WHERE problem IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY half, problem = 'range', place) = 1
)
SELECT request_id, problem IS NULL AS valid, half, if(problem = 'unreadable', NULL, column_name) AS column_name, problem
FROM (SELECT DISTINCT request_id FROM scoring_requests) LEFT JOIN first_problems USING (request_id)
