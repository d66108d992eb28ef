WITH forecast AS (
    SELECT w.site_id, ts + to_hours(utc_offset_hours) AS ts,
        if(isnan(COLUMNS(w.* EXCLUDE (site_id, ts))), NULL, COLUMNS(w.* EXCLUDE (site_id, ts)))
    FROM weather_forecast w JOIN sites s ON s.site_id = w.site_id
),
grid AS (
    SELECT site_id,
        unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2017-01-14 23:00:00', INTERVAL 1 HOUR)) AS ts
    FROM (SELECT DISTINCT site_id FROM forecast)
),
hourly AS (
    SELECT 0 AS scope, site_id, ts, avg(COLUMNS(forecast.* EXCLUDE (site_id, ts)))
    FROM grid LEFT JOIN forecast USING (site_id, ts) GROUP BY site_id, ts
),
observations AS {{repaired_hours}},
timed AS (SELECT * FROM scoring_rows LEFT JOIN {{building_repair}} USING (building_id))
SELECT row_id, building_id, primary_use, square_feet, year_built, country, dayofyear, hour, is_weekend, is_holiday,
    rel_humidity, dew_temperature, sea_level_pressure, wind_speed, wind_direction_y, site_id, meter
FROM {{calendar_columns}} LEFT JOIN {{derived_weather}} USING (site_id, ts)
