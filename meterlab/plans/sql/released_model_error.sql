WITH unscored AS (
    SELECT *, meter AS model_meter FROM {{training_table_build}} JOIN {{holdout_split}} USING (row_id, meter)
)
SELECT meter, model, split, count(*) AS row_count,
    sqrt(avg(pow(if(model = 'lasso', raw, greatest(raw, 0)) - ln(1 + meter_reading), 2))) AS rmse
FROM unscored JOIN (FROM {{raw_predictions}} UNPIVOT (raw FOR model IN (lasso, boost_a, boost_b))) USING (row_id)
GROUP BY ALL
