WITH unscored AS (SELECT *, meter AS model_meter FROM {{scoring_features}})
SELECT row_id, meter, square_feet, boost_a AS prediction,
    boost_a * square_feet / nullif(avg(square_feet) OVER (PARTITION BY meter), 0) AS scaled_prediction
FROM unscored JOIN {{predicted_consumption}} USING (row_id)
