SELECT site_id, last_day(ts) AS month_end, count(*) AS time_count, avg(x) AS mean_reading
FROM (SELECT site_id, ts, avg(meter_reading) AS x FROM {{converted_readings}} WHERE meter = 0 GROUP BY ALL)
GROUP BY ALL
