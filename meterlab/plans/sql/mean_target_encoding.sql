WITH building_labels AS (
    SELECT building_id, primary_use, if(country IN ('UK', 'IE'), 'EU', country) AS country
    FROM buildings LEFT JOIN sites USING (site_id)
),
fitting AS (
    SELECT meter, primary_use, country, ln(1 + meter_reading) AS target
    FROM {{converted_readings}} JOIN building_labels USING (building_id) WHERE meter_reading > 0
)
SELECT row_id, meter, use_code, country_code
FROM scoring_rows
LEFT JOIN building_labels USING (building_id)
LEFT JOIN (SELECT meter, primary_use, avg(target) AS use_code FROM fitting GROUP BY ALL) USING (meter, primary_use)
LEFT JOIN (SELECT meter, country, avg(target) AS country_code FROM fitting GROUP BY ALL) USING (meter, country)
