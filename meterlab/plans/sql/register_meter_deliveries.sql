SELECT
    (SELECT coalesce(max(row_id), -1) FROM meter_readings) + row_number() OVER (ORDER BY file_name, line_no) AS row_id,
    site_id, building_id, meter, ts, meter_reading
FROM {{ingest_meter_csv}} JOIN buildings USING (building_id)
