WITH readings AS {{converted_readings}}
SELECT row_id, site_id, building_id, meter, meter_type, ts, meter_reading,
    dayofyear(ts)::INTEGER AS dayofyear, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
    (isodow(ts) - 1)::INTEGER AS dayofweek, hour(ts)::INTEGER AS hour
FROM readings LEFT JOIN {{meter_names}} USING (meter)
WHERE meter_reading <= (
    SELECT q[2] + 50 * (q[2] - q[1]) FROM (SELECT quantile_cont(meter_reading, [0.25, 0.75]) AS q FROM readings)
)
