WITH first_pass AS (
    SELECT *, coalesce(year_built, median(year_built) OVER (PARTITION BY site_id)) AS year_1
    FROM {{delivered_buildings}}
),
second_pass AS (SELECT *, coalesce(year_1, median(year_1) OVER (PARTITION BY primary_use)) AS year_2 FROM first_pass),
third_pass AS (SELECT *, coalesce(year_2, median(year_2) OVER (PARTITION BY site_id)) AS year_3 FROM second_pass)
SELECT building_id, site_id, primary_use, square_feet, trunc(year_3)::INTEGER AS year_built,
    (third_pass.year_built IS NULL)::INTEGER AS missing_year
FROM third_pass
