WITH pairs AS (
    SELECT feature AS name_a, 'meter_reading' AS name_b, x AS a, meter_reading AS b
    FROM {{candidate_values}}
    WHERE feature NOT IN ('building_id', 'dew_temperature', 'month', 'dayofweek')
)
SELECT name_a AS feature, correlation,
    (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, name_a))::INTEGER AS correlation_rank,
    coalesce(abs(correlation) >= 0.4, false) AS selected
FROM {{pair_correlations}}
