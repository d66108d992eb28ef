-- Every cell of the six CSV inputs as text; null if it is missing.
WITH cells AS (
    SELECT 'meter_readings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM meter_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_history', * FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_forecast', * FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_forecast)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'buildings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM buildings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'scoring_rows', * FROM (SELECT COLUMNS(*)::VARCHAR FROM scoring_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'submission_template', * FROM (SELECT COLUMNS(*)::VARCHAR FROM submission_template)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    CASE
        WHEN column_name = 'primary_use' THEN cell
        WHEN cell = '-0.0' THEN '0.0'
        WHEN lower(cell) NOT IN ('nan', '-nan') THEN cell
    END AS cell
FROM cells
