-- The enclosing statement's timed(site_id, ts, ...) with country, time parts and flags.
SELECT t.*, if(s.country IN ('UK', 'IE'), 'EU', s.country) AS country,
    dayofyear(ts)::INTEGER AS dayofyear, month(ts)::INTEGER AS month, (isodow(ts) - 1)::INTEGER AS dayofweek,
    hour(ts)::INTEGER AS hour, (isodow(ts) >= 6)::INTEGER AS is_weekend,
    (EXISTS (FROM holiday_calendar h WHERE h.country = s.country AND h.holiday_date = ts::DATE))::INTEGER AS is_holiday
FROM timed t LEFT JOIN sites s ON s.site_id = t.site_id
