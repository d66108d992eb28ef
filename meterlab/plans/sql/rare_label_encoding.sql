WITH fitting AS (SELECT meter, primary_use FROM meter_readings JOIN buildings USING (building_id))
SELECT row_id, meter, if(is_frequent OR primary_use IS NULL, primary_use, 'Rare') AS encoded_use
FROM scoring_rows LEFT JOIN buildings USING (building_id) LEFT JOIN {{frequent_uses}} USING (meter, primary_use)
