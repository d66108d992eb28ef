WITH cells AS (
    SELECT site_id, unnest((SELECT list(DISTINCT primary_use) FROM buildings)) AS primary_use
    FROM (SELECT DISTINCT site_id FROM buildings)
)
SELECT site_id, primary_use, count(building_id) AS building_count
FROM cells LEFT JOIN buildings USING (site_id, primary_use)
GROUP BY ALL
