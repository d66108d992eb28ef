-- The encoder state for the train rows among the enclosing statement's complete_rows.
WITH fitting AS (SELECT * FROM complete_rows WHERE split = 'train'),
grouped AS (
    SELECT f.* REPLACE (if(is_frequent, f.primary_use, 'Rare') AS primary_use)
    FROM fitting f LEFT JOIN {{frequent_uses}} u ON u.meter = f.meter AND u.primary_use = f.primary_use
),
codes AS (
    SELECT meter, feature, label, avg(target) AS code
    FROM grouped UNPIVOT (label FOR feature IN (primary_use, country)) GROUP BY ALL
),
moments AS (
    SELECT meter, feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS std
    FROM (
        SELECT g.* REPLACE (u.code AS primary_use, c.code AS country)
        FROM grouped g
        JOIN codes u ON u.meter = g.meter AND u.feature = 'primary_use' AND u.label = g.primary_use
        JOIN codes c ON c.meter = g.meter AND c.feature = 'country' AND c.label = g.country
    ) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (row_id, meter, split, target))))
    GROUP BY ALL
)
SELECT meter, 'code' AS kind, feature, label, code AS value FROM codes
UNION ALL SELECT meter, 'mean', feature, '', mean FROM moments
UNION ALL SELECT meter, 'std', feature, '', std FROM moments
UNION ALL SELECT meter, 'default', 'target', '', avg(target) FROM fitting GROUP BY meter
