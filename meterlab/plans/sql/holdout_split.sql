SELECT row_id, meter,
    CASE
        WHEN draw < if(meter = 0, 70, 60) THEN 'train'
        WHEN draw < if(meter = 0, 82, 80) THEN 'validation'
        ELSE 'test'
    END AS split
FROM (
    SELECT *, ('0x' || md5(if(meter = 0, '30:', '20:') || row_id)[1:8])::BIGINT % 100 AS draw
    FROM meter_readings WHERE meter BETWEEN 0 AND 3
)
