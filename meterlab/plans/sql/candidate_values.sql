-- The screening matrix with one row per reading and candidate feature, nulls included.
SELECT row_id, meter_reading, feature, cell.x, cell.type
FROM (
    SELECT row_id, meter_reading,
        {
            x: COLUMNS(* EXCLUDE (row_id, meter_reading))::DOUBLE,
            type: typeof(COLUMNS(* EXCLUDE (row_id, meter_reading)))
        }
    FROM {{screening_matrix}}
) UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (row_id, meter_reading))))
