SELECT file_name, line_no, status, cells['building_id']::BIGINT AS building_id, cells['meter']::INTEGER AS meter,
    cells['timestamp']::TIMESTAMP AS ts, cells['meter_reading']::DOUBLE AS meter_reading
FROM {{csv_records}}
WHERE dataset = 'meter'
