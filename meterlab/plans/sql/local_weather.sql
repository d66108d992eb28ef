-- The weather history of known sites on their own clock.
SELECT w.* REPLACE (ts + to_hours(utc_offset_hours) AS ts)
FROM {{delivered_weather}} w JOIN sites s ON s.site_id = w.site_id
