-- The histograms of the enclosing statement's samples(series, n, x), with n bins per series.
WITH ranges AS (
    SELECT series, n, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM samples WHERE x IS NOT NULL GROUP BY series, n
),
counts AS (
    SELECT series, least(floor(n * (x - lo) / (hi - lo) + 1e-9), n - 1) AS bin, count(*) AS value_count
    FROM samples JOIN ranges USING (series, n) WHERE x IS NOT NULL GROUP BY ALL
),
bins AS (SELECT *, unnest(range(n))::INTEGER AS bin FROM ranges)
SELECT series, bins.bin, lo + bins.bin * (hi - lo) / n AS bin_start, lo + (bins.bin + 1) * (hi - lo) / n AS bin_end,
    coalesce(value_count, 0) AS value_count
FROM bins LEFT JOIN counts USING (series, bin)
