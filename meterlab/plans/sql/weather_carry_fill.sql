SELECT site_id, ts,
    coalesce(
        last_value(COLUMNS(* EXCLUDE (site_id, ts, observations)) IGNORE NULLS) OVER forwards,
        last_value(COLUMNS(* EXCLUDE (site_id, ts, observations)) IGNORE NULLS) OVER backwards
    )
FROM {{weather_hourly_grid}}
WINDOW forwards AS (PARTITION BY site_id ORDER BY ts), backwards AS (PARTITION BY site_id ORDER BY ts DESC)
