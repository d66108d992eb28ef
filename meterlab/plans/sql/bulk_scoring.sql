WITH unscored AS (SELECT *, meter AS model_meter FROM {{scoring_features}})
SELECT row_id, site_id, meter,
    COLUMNS(p.* EXCLUDE row_id)
        * CASE WHEN reports_kbtu AND meter = 0 THEN 3.4118 WHEN reports_kbtu AND meter = 1 THEN 12 ELSE 1 END
FROM unscored LEFT JOIN {{predicted_consumption}} p USING (row_id) LEFT JOIN sites USING (site_id)
