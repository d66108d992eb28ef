WITH readings AS {{delivered_readings}},
ends AS (
    (SELECT 'head' AS side, * FROM readings ORDER BY row_id LIMIT 3)
    UNION ALL (SELECT 'tail', * FROM readings ORDER BY row_id DESC LIMIT 3)
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_id))::INTEGER AS position, * EXCLUDE side FROM ends
