SELECT row_id, meter_type, site_id, building_id, ts, meter_reading
FROM {{delivered_readings}} JOIN {{meter_names}} USING (meter)
