WITH samples AS (SELECT site_id AS series, 10 AS n, year_built AS x FROM {{delivered_buildings}})
SELECT * RENAME (series AS site_id, value_count AS building_count) FROM {{equal_width_bins}}
