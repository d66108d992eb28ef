SELECT file_name, line_no, status, cells['site_id']::BIGINT AS site_id, cells['building_id']::BIGINT AS building_id,
    cells['primary_use'] AS primary_use, cells['square_feet']::INTEGER AS square_feet,
    cells['year_built']::DOUBLE AS year_built, cells['floor_count']::DOUBLE AS floor_count
FROM {{csv_records}}
WHERE dataset = 'building'
