WITH weather AS (SELECT *, true AS is_observed FROM {{local_weather}}),
grid AS (
    SELECT site_id, unnest((SELECT list(ts) FROM {{history_hours}})) AS ts FROM (SELECT DISTINCT site_id FROM weather)
)
SELECT site_id, ts, count(is_observed) AS observations, avg(COLUMNS(weather.* EXCLUDE (site_id, ts, is_observed)))
FROM grid LEFT JOIN weather USING (site_id, ts)
GROUP BY site_id, ts
