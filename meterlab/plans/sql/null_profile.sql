SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    round_even(10000 * missing_count / row_count, 0) / 100 AS missing_pct
FROM {{input_cells}}
WHERE table_name NOT IN ('scoring_rows', 'submission_template')
GROUP BY table_name, column_name
