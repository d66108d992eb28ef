WITH per_key AS (
    SELECT 'meter_readings' AS table_name, count(*) AS n FROM meter_readings GROUP BY building_id, meter, ts
    UNION ALL SELECT 'scoring_rows', count(*) FROM scoring_rows GROUP BY building_id, meter, ts
    UNION ALL SELECT 'weather_history', count(*) FROM weather_history GROUP BY site_id, ts
    UNION ALL SELECT 'weather_forecast', count(*) FROM weather_forecast GROUP BY site_id, ts
    UNION ALL SELECT 'buildings', count(*) FROM buildings GROUP BY building_id
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) AS key_count, count(*) FILTER (n > 1) AS repeated_keys,
    sum(n - 1)::BIGINT AS extra_rows
FROM per_key
GROUP BY table_name
