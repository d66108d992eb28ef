WITH timed AS (SELECT * FROM meter_readings LEFT JOIN {{meter_names}} USING (meter))
SELECT row_id, meter_type, country, dayofyear, month, dayofweek, hour, is_weekend, is_holiday FROM {{calendar_columns}}
