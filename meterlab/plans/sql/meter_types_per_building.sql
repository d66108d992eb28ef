SELECT meter_types, count(*) AS building_count
FROM (
    SELECT count(DISTINCT meter)::INTEGER AS meter_types
    FROM meter_readings WHERE meter BETWEEN 0 AND 3 GROUP BY building_id
)
GROUP BY meter_types
