-- The enclosing statement's hourly(scope, site_id, ts, measures), one row per hour and modelled measure,
-- with its gaps filled both by straight lines and by the not-a-knot spline. The spline's second
-- derivatives solve a tridiagonal system (a, b, c, d), here by cyclic reduction.
WITH RECURSIVE cells AS (
    SELECT dense_rank() OVER (ORDER BY scope, site_id, measure) AS series, scope, site_id, measure, ts,
        epoch(ts) / 3600 AS x, y
    FROM hourly UNPIVOT INCLUDE NULLS (
        y FOR measure IN (air_temperature, dew_temperature, sea_level_pressure, wind_direction, wind_speed)
    )
),
knots AS (
    SELECT series, x, y, row_number() OVER w AS i, count(*) OVER (PARTITION BY series) AS n,
        x - lag(x) OVER w AS h0, lead(x) OVER w - x AS h1,
        6 * ((lead(y) OVER w - y) / h1 - (y - lag(y) OVER w) / h0) AS d
    FROM cells WHERE y IS NOT NULL
    WINDOW w AS (PARTITION BY series ORDER BY x)
),
reduction AS (
    SELECT series, i, n, 1 AS stride,
        CASE i WHEN 2 THEN 0 WHEN n - 1 THEN (h0 * h0 - h1 * h1) / h0 ELSE h0 END AS a,
        (h0 + h1) * CASE i WHEN 2 THEN (h0 + 2 * h1) / h1 WHEN n - 1 THEN (h1 + 2 * h0) / h0 ELSE 2 END AS b,
        CASE i WHEN 2 THEN (h1 * h1 - h0 * h0) / h1 WHEN n - 1 THEN 0 ELSE h1 END AS c,
        d
    FROM knots WHERE n >= 4 AND i BETWEEN 2 AND n - 1
    UNION ALL
    SELECT e.series, e.i, e.n, 2 * e.stride,
        coalesce(-e.a * p.a / p.b, 0),
        e.b - coalesce(e.a * p.c / p.b, 0) - coalesce(e.c * q.a / q.b, 0),
        coalesce(-e.c * q.c / q.b, 0),
        e.d - coalesce(e.a * p.d / p.b, 0) - coalesce(e.c * q.d / q.b, 0)
    FROM reduction e
    LEFT JOIN reduction p ON p.series = e.series AND p.i = e.i - e.stride
    LEFT JOIN reduction q ON q.series = e.series AND q.i = e.i + e.stride
    WHERE e.stride < e.n
),
curved AS (
    SELECT series, i, x, y,
        CASE
            WHEN n < 4 THEN 0
            WHEN i = 1 THEN lead(m) OVER w + (lead(m) OVER w - lead(m, 2) OVER w) * h1 / lead(h1) OVER w
            WHEN i = n THEN lag(m) OVER w + (lag(m) OVER w - lag(m, 2) OVER w) * h0 / lag(h0) OVER w
            ELSE m
        END AS curvature
    FROM knots LEFT JOIN (SELECT series, i, d / b AS m FROM reduction WHERE stride >= n) USING (series, i)
    WINDOW w AS (PARTITION BY series ORDER BY i)
),
placed AS (SELECT *, count(y) OVER (PARTITION BY series ORDER BY x) AS i FROM cells)
SELECT scope, site_id, ts, measure,
    coalesce(e.y, p.y + (q.y - p.y) * (e.x - p.x) / (q.x - p.x), p.y, q.y) AS linear,
    linear - coalesce(
        (e.x - p.x) * (q.x - e.x) / (6 * (q.x - p.x))
            * (p.curvature * (2 * q.x - p.x - e.x) + q.curvature * (q.x - 2 * p.x + e.x)),
        0
    ) AS cubic
FROM placed e
LEFT JOIN curved p ON p.series = e.series AND p.i = e.i
LEFT JOIN curved q ON q.series = e.series AND q.i = e.i + 1
