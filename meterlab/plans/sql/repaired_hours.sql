-- The enclosing statement's hourly(scope, site_id, ts, measures) with gaps filled and donors applied.
WITH filled AS (
    SELECT scope, site_id, ts,
        max(cubic) FILTER (measure = 'air_temperature') AS air_temperature,
        max(cubic) FILTER (measure = 'dew_temperature') AS dew_temperature,
        max(cubic) FILTER (measure = 'sea_level_pressure') AS sea_level_pressure,
        max(linear) FILTER (measure = 'wind_direction') AS wind_direction,
        max(linear) FILTER (measure = 'wind_speed') AS wind_speed
    FROM {{interpolated_hours}}
    GROUP BY ALL
)
SELECT own.* REPLACE (coalesce(donor.sea_level_pressure, own.sea_level_pressure) AS sea_level_pressure)
FROM filled own
JOIN sites s ON s.site_id = own.site_id
LEFT JOIN filled donor ON donor.scope = own.scope AND donor.site_id = s.pressure_donor_id AND donor.ts = own.ts
