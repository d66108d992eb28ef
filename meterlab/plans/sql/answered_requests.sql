-- The answers to all requests. The enclosing statement's shared(shared_meter) names the meter whose model
-- scores every row, or is null.
WITH verdicts AS {{request_validation}},
timed AS (
    SELECT *, request_id AS scope, row_number() OVER (ORDER BY request_id, position) AS row_id
    FROM {{request_meter_rows}} LEFT JOIN {{building_repair}} USING (building_id)
    WHERE request_id IN (SELECT request_id FROM verdicts WHERE valid)
),
reported AS (
    SELECT request_id AS scope,
        w.* EXCLUDE (request_id, row_label, position) REPLACE (ts + to_hours(utc_offset_hours) AS ts)
    FROM {{request_weather_rows}} w JOIN sites s ON s.site_id = w.site_id
    WHERE w.ts IS NOT NULL AND request_id IN (SELECT request_id FROM verdicts WHERE valid)
),
spans AS (
    SELECT scope, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM (SELECT scope, ts FROM timed UNION ALL SELECT scope, ts FROM reported)
    GROUP BY scope
),
hourly AS (
    SELECT scope, site_id, ts, avg(COLUMNS(reported.* EXCLUDE (scope, site_id, ts)))
    FROM (SELECT DISTINCT scope, site_id FROM reported) JOIN spans USING (scope)
    LEFT JOIN reported USING (scope, site_id, ts)
    GROUP BY scope, site_id, ts
),
observations AS {{repaired_hours}},
unscored AS (
    SELECT *, coalesce((FROM shared), meter) AS model_meter
    FROM {{calendar_columns}} LEFT JOIN {{derived_weather}} USING (scope, site_id, ts)
),
answered AS (
    SELECT request_id, position, boost_a AS prediction, model_version
    FROM unscored LEFT JOIN {{predicted_consumption}} USING (row_id)
    LEFT JOIN model_bundles ON model_bundles.meter = model_meter
    QUALIFY bool_and(boost_a IS NOT NULL) OVER (PARTITION BY request_id)
)
SELECT request_id, coalesce(position, -1) AS position,
    CASE WHEN NOT valid THEN 'invalid' WHEN prediction IS NULL THEN 'missing_values' ELSE 'ok' END AS status,
    prediction, model_version
FROM verdicts LEFT JOIN answered USING (request_id)
