-- The building register with NaN as null.
SELECT * REPLACE (
    if(isnan(year_built), NULL, year_built) AS year_built,
    if(isnan(floor_count), NULL, floor_count) AS floor_count
)
FROM buildings
