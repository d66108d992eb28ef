-- The readings with NaN as null.
SELECT * REPLACE (if(isnan(meter_reading), NULL, meter_reading) AS meter_reading) FROM meter_readings
