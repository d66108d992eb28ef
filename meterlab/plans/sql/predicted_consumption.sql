-- The raw predictions as consumption in common units.
SELECT row_id, exp(greatest(COLUMNS(* EXCLUDE row_id), 0)) - 1 FROM {{raw_predictions}}
