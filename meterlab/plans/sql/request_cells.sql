-- One row per value of a readable half.
WITH columns AS (
    SELECT request_id, half, unnest(json_keys(document)) AS column_name, unnest(json_extract(document, '$.*')) AS cells
    FROM {{request_halves}}
),
cells AS (
    SELECT request_id, half, column_name, unnest(json_keys(cells)) AS row_label,
        unnest(json_type(cells, '$.*')) AS kind, unnest(json_extract_string(cells, '$.*')) AS cell
    FROM columns
)
SELECT request_id, half, column_name, row_label,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell::DOUBLE END AS number,
    CASE WHEN number = trunc(number) THEN try_cast(cell AS BIGINT) END AS whole,
    number IS NULL AND kind <> 'NULL' AS is_mistyped
FROM cells
