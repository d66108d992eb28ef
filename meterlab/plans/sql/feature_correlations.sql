WITH pairs AS {{candidate_pairs}}
SELECT * RENAME (name_a AS feature_a, name_b AS feature_b), coalesce(abs(correlation) >= 0.5, false) AS is_high
FROM {{pair_correlations}}
