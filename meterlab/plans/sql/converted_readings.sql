-- The readings that have a value, in common units.
SELECT r.* REPLACE (
    CASE
        WHEN s.reports_kbtu AND meter = 0 THEN meter_reading * 0.2931
        WHEN s.reports_kbtu AND meter = 1 THEN meter_reading * 0.0833
        ELSE meter_reading
    END AS meter_reading
)
FROM {{delivered_readings}} r LEFT JOIN sites s ON s.site_id = r.site_id
WHERE meter_reading IS NOT NULL
