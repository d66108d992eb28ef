WITH required AS (
    SELECT file_name, any_value(fields) FILTER (line_no = 1) AS header,
        CASE dataset
            WHEN 'meter' THEN ['building_id', 'meter', 'timestamp']
            WHEN 'weather' THEN ['site_id', 'timestamp', 'air_temperature', 'dew_temperature', 'sea_level_pressure',
                'wind_speed', 'wind_direction']
        END AS names
    FROM {{csv_line_fields}}
    GROUP BY file_name, dataset
),
checks AS (
    SELECT file_name, column_name, coalesce(list_contains(header, column_name), false) AS present
    FROM required, unnest(names) listed(column_name)
)
SELECT file_name, column_name, present,
    count(*) FILTER (present AND fits_header AND cell IS NULL) AS null_values,
    count(*) FILTER (fits_header AND is_bad) AS bad_values,
    present AND bad_values = 0 AS conforms
FROM checks LEFT JOIN {{csv_values}} USING (file_name, column_name)
GROUP BY file_name, column_name, present
