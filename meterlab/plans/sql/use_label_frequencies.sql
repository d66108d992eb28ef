SELECT meter, primary_use, count(*) AS reading_count, count(*) / sum(count(*)) OVER (PARTITION BY meter) AS share,
    share < 0.05 AS is_rare,
    (row_number() OVER (PARTITION BY meter ORDER BY count(*) DESC, primary_use))::INTEGER AS frequency_rank
FROM meter_readings JOIN buildings USING (building_id)
WHERE meter BETWEEN 0 AND 3
GROUP BY meter, primary_use
