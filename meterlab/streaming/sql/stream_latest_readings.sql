SELECT building_id, meter, ts, row_id, site_id, meter_reading, count(*) OVER same_key AS deliveries
FROM {{delivered_readings}}
WINDOW same_key AS (PARTITION BY building_id, meter, ts)
QUALIFY row_id = max(row_id) OVER same_key
