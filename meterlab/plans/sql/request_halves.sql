-- Both halves of every request as JSON; null unless the half is an object of objects.
WITH texts AS (
    SELECT request_id, half,
        CASE
            WHEN meter_file IS NOT NULL OR weather_file IS NOT NULL
                THEN try_cast(if(half = 'meter', meter_file, weather_file) AS JSON)
            ELSE json_extract(try_cast(body AS JSON), '$.' || half)
        END AS document
    FROM (SELECT *, unnest(['meter', 'weather']) AS half FROM (SELECT DISTINCT * FROM scoring_requests))
)
SELECT request_id, half,
    CASE WHEN json_type(document) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(document, '$.*'))
        THEN document
    END AS document
FROM texts
