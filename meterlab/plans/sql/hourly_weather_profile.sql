SELECT site_id, hour(ts)::INTEGER AS hour, count(*) AS row_count, avg(COLUMNS(* EXCLUDE (site_id, ts)))
FROM {{delivered_weather}}
GROUP BY site_id, hour(ts)
