WITH cells AS (
    SELECT building_id, name, x
    FROM {{delivered_buildings}} UNPIVOT INCLUDE NULLS (x FOR name IN (square_feet, year_built, floor_count))
),
pairs AS (
    SELECT l.name AS name_a, r.name AS name_b, l.x AS a, r.x AS b
    FROM cells l JOIN cells r ON l.building_id = r.building_id AND l.name < r.name
)
SELECT * RENAME (name_a AS column_a, name_b AS column_b) FROM {{pair_correlations}}
