-- One row per non-blank record and declared column: its text, and whether that spells a value of its type.
WITH lines AS {{csv_line_fields}},
layout AS (
    SELECT dataset, unnest(names) AS column_name, kind, is_mandatory
    FROM (VALUES
        ('meter', ['building_id'], 'bigint', true),
        ('meter', ['meter'], 'int', true),
        ('meter', ['timestamp'], 'time', true),
        ('meter', ['meter_reading'], 'double', false),
        ('weather', ['site_id'], 'bigint', true),
        ('weather', ['timestamp'], 'time', true),
        ('weather', ['air_temperature', 'cloud_coverage', 'dew_temperature', 'precip_depth_1_hr',
            'sea_level_pressure', 'wind_direction', 'wind_speed'], 'double', false),
        ('building', ['site_id', 'building_id'], 'bigint', true),
        ('building', ['primary_use'], 'text', true),
        ('building', ['square_feet'], 'int', true),
        ('building', ['year_built', 'floor_count'], 'double', false)
    ) columns(dataset, names, kind, is_mandatory)
),
texts AS (
    SELECT l.file_name, l.line_no, layout.*,
        coalesce(len(l.fields) = len(h.fields), false) AS fits_header,
        l.fields[list_position(h.fields, column_name)] AS field,
        CASE
            WHEN kind = 'text' THEN nullif(field, '')
            WHEN trim(field, ' ') NOT IN ('', 'NA', 'NaN', 'null') THEN trim(field, ' ')
        END AS cell
    FROM lines l
    JOIN layout ON layout.dataset = l.dataset
    LEFT JOIN lines h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1 AND trim(l.line_text, ' ') <> ''
)
SELECT *,
    cell IS NOT NULL AND NOT CASE kind
        WHEN 'bigint' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'time'
            THEN strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM cell
        ELSE true
    END AS is_bad
FROM texts
