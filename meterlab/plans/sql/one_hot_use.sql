SELECT building_id, list_position(uses, primary_use) - 1 AS label_index,
    [(label = primary_use)::INTEGER FOR label IN uses] AS indicators
FROM (SELECT *, (SELECT list(DISTINCT primary_use ORDER BY primary_use) FROM buildings) AS uses FROM buildings)
