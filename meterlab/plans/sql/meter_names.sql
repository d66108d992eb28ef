SELECT * FROM (VALUES (0, 'electricity'), (1, 'chilledwater'), (2, 'steam'), (3, 'hotwater')) names(meter, meter_type)
