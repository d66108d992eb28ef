-- Pearson's coefficient for the enclosing statement's pairs(name_a, name_b, a, b).
SELECT name_a, name_b, count(a + b) AS pair_rows,
    CASE WHEN count(DISTINCT a) FILTER (b IS NOT NULL) > 1 AND count(DISTINCT b) FILTER (a IS NOT NULL) > 1
        THEN corr(a, b)
    END AS correlation
FROM pairs
GROUP BY name_a, name_b
