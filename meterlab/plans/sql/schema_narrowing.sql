WITH declared AS (
    SELECT 'meter_readings' AS table_name, column_name, column_type FROM (DESCRIBE meter_readings)
    UNION ALL SELECT 'weather_history', column_name, column_type FROM (DESCRIBE weather_history)
    UNION ALL SELECT 'buildings', column_name, column_type FROM (DESCRIBE buildings)
    UNION ALL SELECT 'scoring_rows', column_name, column_type FROM (DESCRIBE scoring_rows)
)
SELECT table_name, column_name, replace(lower(column_type), 'integer', 'int') AS source_type,
    min(try_cast(cell AS BIGINT)) FILTER (column_type <> 'DOUBLE') AS min_value,
    max(try_cast(cell AS BIGINT)) FILTER (column_type <> 'DOUBLE') AS max_value,
    CASE
        WHEN column_type = 'DOUBLE' THEN 'float'
        WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
        WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
        WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
        ELSE source_type
    END AS narrow_type
FROM declared LEFT JOIN {{input_cells}} USING (table_name, column_name)
WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
GROUP BY table_name, column_name, column_type
