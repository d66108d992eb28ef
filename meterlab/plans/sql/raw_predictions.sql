-- The logarithmic predictions for the rows that can be scored among the enclosing statement's
-- unscored(row_id, meter, model_meter, features). The encoders are those of meter, the trees those of model_meter.
WITH RECURSIVE encoders AS (
    SELECT meter, default_code, map_from_entries(use_codes) AS uses, map_from_entries(country_codes) AS countries
    FROM model_bundles
),
coded AS (
    SELECT row_id, meter, model_meter, building_id::DOUBLE AS building_id,
        CASE WHEN primary_use IS NOT NULL THEN coalesce(uses[primary_use], uses['Rare']) END AS primary_use,
        CASE WHEN country IS NOT NULL THEN coalesce(countries[country], default_code) END AS country,
        square_feet, year_built, dayofyear, hour, is_weekend, is_holiday,
        rel_humidity, dew_temperature, sea_level_pressure, wind_speed, wind_direction_y
    FROM unscored JOIN encoders USING (meter)
),
scaled AS (
    SELECT row_id, model_meter, feature, (x - mean) / std AS z, lasso_weight, lasso_intercept
    FROM (
        FROM (FROM coded WHERE COLUMNS(*) IS NOT NULL)
        UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (row_id, meter, model_meter))))
    )
    JOIN (SELECT meter, lasso_intercept, unnest(features, recursive := true) FROM model_bundles) USING (meter, feature)
),
linear AS (
    SELECT row_id, model_meter, any_value(lasso_intercept) + sum(lasso_weight * z) AS lasso FROM scaled GROUP BY ALL
),
nodes AS (
    SELECT meter AS model_meter, 'boost_a' AS model, unnest(trees_a, recursive := true) FROM model_bundles
    UNION ALL SELECT meter, 'boost_b', unnest(trees_b, recursive := true) FROM model_bundles
),
paths AS (
    SELECT row_id, model_meter, model, tree, node FROM linear JOIN nodes USING (model_meter) WHERE node = 0
    UNION ALL
    SELECT row_id, p.model_meter, model, tree, if(z <= threshold, le_node, gt_node)
    FROM paths p JOIN nodes USING (model_meter, model, tree, node) JOIN scaled USING (row_id, feature)
),
boosted AS (
    SELECT row_id, sum(leaf_value) FILTER (model = 'boost_a') AS boost_a,
        sum(leaf_value) FILTER (model = 'boost_b') AS boost_b
    FROM paths JOIN nodes USING (model_meter, model, tree, node)
    GROUP BY row_id
)
SELECT row_id, lasso, boost_a, boost_b FROM linear JOIN boosted USING (row_id)
