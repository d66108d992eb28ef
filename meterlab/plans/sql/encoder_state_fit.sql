WITH complete_rows AS {{complete_training_rows}}
SELECT * FROM {{fitted_encoder}}
