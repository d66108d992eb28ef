SELECT name_a AS feature_a, name_b AS feature_b,
    count(*) FILTER ((a IS NULL) <> (b IS NULL) OR abs(a - b) > 1e-9) AS differing_rows,
    differing_rows = 0 AND bool_and(is_same_type) AS is_duplicate
FROM {{candidate_pairs}}
GROUP BY name_a, name_b
