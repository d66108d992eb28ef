WITH series AS (
    SELECT building_id, meter_type, count(DISTINCT ts) FILTER (ts IN {{history_hours}}) < 1440 AS is_incomplete
    FROM meter_readings JOIN {{meter_names}} USING (meter)
    GROUP BY building_id, meter_type
)
SELECT coalesce(meter_type, 'all') AS scope,
    count(*) AS series_count,
    count(*) FILTER (is_incomplete) AS incomplete_series,
    (100 * incomplete_series // series_count)::INTEGER AS incomplete_series_pct,
    count(DISTINCT building_id) AS building_count,
    count(DISTINCT building_id) FILTER (is_incomplete) AS incomplete_buildings,
    (100 * incomplete_buildings // building_count)::INTEGER AS incomplete_buildings_pct
FROM series
GROUP BY ROLLUP (meter_type)
HAVING count(*) > 0
