SELECT table_name, column_name, count(x) AS value_count, count(*) - count(x) AS missing_count,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM {{measured_values}}
GROUP BY ALL
