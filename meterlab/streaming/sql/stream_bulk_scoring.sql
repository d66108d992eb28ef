SELECT row_id, meter, boost_a AS prediction, CASE WHEN boost_a IS NOT NULL THEN model_version END AS model_version
FROM {{bulk_scoring}} LEFT JOIN model_bundles USING (meter)
