SELECT *, coalesce(variance = 0, false) AS is_constant, coalesce(variance < 0.01, false) AS is_quasi_constant
FROM (
    SELECT feature, count(x) AS value_count, if(count(x) > 1 AND min(x) = max(x), 0, var_samp(x)) AS variance
    FROM {{candidate_values}}
    GROUP BY feature
)
