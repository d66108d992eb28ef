SELECT ts FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2016-02-29 23:00:00', INTERVAL 1 HOUR) hours(ts)
