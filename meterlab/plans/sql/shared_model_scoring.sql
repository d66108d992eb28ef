WITH unscored AS (SELECT *, 0 AS model_meter FROM {{scoring_features}})
SELECT row_id, meter, boost_a AS prediction FROM unscored LEFT JOIN {{predicted_consumption}} USING (row_id)
