SELECT file_name, line_no, status, cells['site_id']::BIGINT AS site_id, cells['timestamp']::TIMESTAMP AS ts,
    cells['air_temperature']::DOUBLE AS air_temperature,
    cells['cloud_coverage']::DOUBLE AS cloud_coverage,
    cells['dew_temperature']::DOUBLE AS dew_temperature,
    cells['precip_depth_1_hr']::DOUBLE AS precip_depth_1_hr,
    cells['sea_level_pressure']::DOUBLE AS sea_level_pressure,
    cells['wind_direction']::DOUBLE AS wind_direction,
    cells['wind_speed']::DOUBLE AS wind_speed
FROM {{csv_records}}
WHERE dataset = 'weather'
