WITH weather AS {{delivered_weather}},
temperatures AS (
    SELECT site_id, area_id, ts, avg(air_temperature) AS x,
        site_id IN (SELECT site_id FROM weather WHERE sea_level_pressure IS NOT NULL) AS has_pressure
    FROM weather JOIN sites USING (site_id)
    WHERE air_temperature IS NOT NULL
    GROUP BY site_id, area_id, ts
),
pairs AS (
    SELECT r.site_id, c.site_id AS candidate_id, count(*) AS shared_times, avg(abs(r.x - c.x)) AS mean_abs_difference
    FROM temperatures r JOIN temperatures c ON c.area_id = r.area_id AND c.ts = r.ts
    WHERE c.has_pressure AND NOT r.has_pressure
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY site_id ORDER BY round(mean_abs_difference, 6), candidate_id))::INTEGER
        AS donor_rank
FROM pairs
