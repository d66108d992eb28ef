SELECT column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count, null_count = 0 AS passed
FROM (SELECT COLUMNS(* EXCLUDE row_id) IS NULL FROM {{scoring_features}})
UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
