WITH weather AS (SELECT *, ts::DATE AS day FROM {{delivered_weather}}),
days AS (
    SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM weather GROUP BY site_id
)
SELECT site_id, day, count(ts) AS row_count, avg(COLUMNS(weather.* EXCLUDE (site_id, ts, day)))
FROM days LEFT JOIN weather USING (site_id, day)
GROUP BY site_id, day
