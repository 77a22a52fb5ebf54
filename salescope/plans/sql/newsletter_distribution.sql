WITH g AS (SELECT newsletter, count(*) AS customers FROM shopper GROUP BY newsletter)
SELECT newsletter, CASE WHEN newsletter = 1 THEN 'Si' ELSE 'No' END AS label, customers,
       CAST(((CAST((100 * customers) * 1 AS HUGEINT) * 200 + CAST((sum(customers) OVER ()) * 1 AS HUGEINT)) // (2 * CAST((sum(customers) OVER ()) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM g
