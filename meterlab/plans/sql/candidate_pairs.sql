-- The values of every pair of candidate features on every row of the screening matrix.
WITH cells AS {{candidate_values}}
SELECT l.feature AS name_a, r.feature AS name_b, l.x AS a, r.x AS b, l.type = r.type AS is_same_type
FROM cells l JOIN cells r ON l.row_id = r.row_id AND l.feature < r.feature
