SELECT * EXCLUDE site_id
FROM {{local_weather}}
WHERE ts BETWEEN TIMESTAMP '2016-01-01' AND TIMESTAMP '2016-01-31 23:00:00'
    AND site_id = (
        SELECT site_id FROM sites LEFT JOIN buildings USING (site_id)
        GROUP BY site_id ORDER BY count(building_id) DESC, site_id LIMIT 1
    )
