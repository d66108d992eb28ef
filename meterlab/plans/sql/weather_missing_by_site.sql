SELECT site_id, measure, count(*) - count(x) AS missing_hours,
    round_even(10000 * missing_hours / 1440, 0) / 100 AS missing_pct
FROM {{weather_hourly_grid}} UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (site_id, ts, observations))))
GROUP BY site_id, measure
