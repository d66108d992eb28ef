SELECT meter, model, count(*) AS input_rows, count(prediction) AS predicted_rows,
    input_rows = predicted_rows AS complete
FROM {{bulk_scoring}} UNPIVOT INCLUDE NULLS (prediction FOR model IN (lasso, boost_a, boost_b))
GROUP BY meter, model
