-- Each non-blank record with its status and, if that is ok, a map from column name to text.
SELECT dataset, file_name, line_no,
    CASE
        WHEN NOT bool_and(fits_header) THEN 'field_count'
        WHEN bool_or(is_bad) THEN 'bad_value'
        WHEN bool_or(is_mandatory AND cell IS NULL) THEN 'missing_value'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN map_from_entries(list((column_name, cell))) END AS cells
FROM {{csv_values}}
GROUP BY dataset, file_name, line_no
