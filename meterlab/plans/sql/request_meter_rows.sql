SELECT request_id, row_label,
    (row_number() OVER (PARTITION BY request_id ORDER BY length(row_label), row_label) - 1)::INTEGER AS position,
    max(whole) FILTER (column_name = 'building_id') AS building_id,
    try_cast(max(whole) FILTER (column_name = 'meter') AS INTEGER) AS meter,
    max(try(epoch_ms(whole))) FILTER (column_name = 'timestamp') AS ts
FROM {{request_cells}}
WHERE half = 'meter'
GROUP BY request_id, row_label
