-- The weather history with NaN as null.
SELECT site_id, ts, if(isnan(COLUMNS(* EXCLUDE (site_id, ts))), NULL, COLUMNS(* EXCLUDE (site_id, ts)))
FROM weather_history
