-- The uses that stay ungrouped among the enclosing statement's fitting(meter, primary_use).
SELECT meter, primary_use, true AS is_frequent
FROM fitting
WHERE primary_use IS NOT NULL
GROUP BY meter, primary_use
QUALIFY count(*) OVER (PARTITION BY meter) <= 10 OR 20 * count(*) >= sum(count(*)) OVER (PARTITION BY meter)
