WITH grid AS {{weather_hourly_grid}}
SELECT own.site_id, own.ts, coalesce(donor.sea_level_pressure, own.sea_level_pressure) AS sea_level_pressure,
    donor.sea_level_pressure IS NOT NULL AS from_donor
FROM grid own
JOIN sites s ON s.site_id = own.site_id
LEFT JOIN grid donor ON donor.site_id = s.pressure_donor_id AND donor.ts = own.ts
