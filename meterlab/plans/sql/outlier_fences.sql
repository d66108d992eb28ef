WITH readings AS (SELECT meter_reading AS x FROM {{converted_readings}}),
spread AS (
    SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_samp(x) AS std,
        count(*) AS n
    FROM readings
),
fences AS (
    SELECT 'iqr_1_5' AS rule, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, n FROM spread
    UNION ALL SELECT 'iqr_50', q1 - 50 * (q3 - q1), q3 + 50 * (q3 - q1), n FROM spread
    UNION ALL SELECT 'std_1_5', mean - 1.5 * std, mean + 1.5 * std, n FROM spread
),
counted AS (SELECT *, (SELECT count(*) FROM readings WHERE x - upper_fence > 1e-9) AS above_count FROM fences)
SELECT * EXCLUDE n, round_even(10000 * above_count / nullif(n, 0), 0) / 100 AS above_pct FROM counted
