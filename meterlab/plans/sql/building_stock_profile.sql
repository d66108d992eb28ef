SELECT if(site_id IS NULL, 'use', 'site') AS dimension, coalesce(site_id::VARCHAR, primary_use) AS group_value,
    count(*) AS building_count, avg(square_feet) AS mean_square_feet, avg(year_built) AS mean_year_built,
    avg(floor_count) AS mean_floor_count, count(*) - count(year_built) AS missing_years,
    round_even(10000 * missing_years / building_count, 0) / 100 AS missing_years_pct
FROM {{delivered_buildings}}
GROUP BY GROUPING SETS (site_id, primary_use)
