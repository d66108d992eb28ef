WITH series AS (
    SELECT 'meter_readings' AS table_name, count(DISTINCT ts) FILTER (ts IN {{history_hours}}) AS hours
    FROM meter_readings GROUP BY building_id, meter
    UNION ALL
    SELECT 'weather_history', count(DISTINCT ts) FILTER (ts IN {{history_hours}}) FROM weather_history GROUP BY site_id
)
SELECT table_name, count(*) AS series_count, count(*) * 1440 AS expected_hours, sum(hours)::BIGINT AS present_hours,
    expected_hours - present_hours AS missing_hours
FROM series
GROUP BY table_name
