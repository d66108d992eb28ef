WITH unscored AS (SELECT *, meter AS model_meter FROM {{training_table_build}}),
latest AS (
    FROM unscored JOIN {{predicted_consumption}} USING (row_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY building_id, meter, ts)
)
SELECT building_id, meter, last_day(ts) AS month_end, count(*) AS reading_count, sum(meter_reading) AS actual,
    sum(boost_a) AS baseline, sum(boost_a) - sum(meter_reading) AS savings
FROM latest
GROUP BY ALL
