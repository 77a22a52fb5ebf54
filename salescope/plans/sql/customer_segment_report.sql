SELECT 'age' AS segmentation, CASE WHEN age BETWEEN 18 AND 27 THEN '18-27' WHEN age BETWEEN 28 AND 37 THEN '28-37'
              WHEN age BETWEEN 38 AND 47 THEN '38-47' WHEN age BETWEEN 48 AND 57 THEN '48-57'
              WHEN age BETWEEN 58 AND 67 THEN '58-67' ELSE '68+' END AS segment, CASE WHEN age BETWEEN 18 AND 27 THEN '18-27' WHEN age BETWEEN 28 AND 37 THEN '28-37'
              WHEN age BETWEEN 38 AND 47 THEN '38-47' WHEN age BETWEEN 48 AND 57 THEN '48-57'
              WHEN age BETWEEN 58 AND 67 THEN '58-67' ELSE '68+' END AS label, count(*) AS customers,
       CAST(((CAST((sum(total_spend)) * 100 AS HUGEINT) * 200 + CAST((count(total_spend)) * 100 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 100 AS HUGEINT))) AS DOUBLE) / 100 AS mean_spend,
       CAST(((CAST((sum(purchase_count)) * 1 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS mean_purchases
FROM shopper GROUP BY 2, 3
UNION ALL
SELECT 'gender', coalesce(CAST(gender AS VARCHAR), 'null'),
       CASE WHEN gender = 1 THEN 'Femenino' ELSE 'Masculino' END, count(*),
       CAST(((CAST((sum(total_spend)) * 100 AS HUGEINT) * 200 + CAST((count(total_spend)) * 100 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 100 AS HUGEINT))) AS DOUBLE) / 100,
       CAST(((CAST((sum(purchase_count)) * 1 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1 AS HUGEINT))) AS DOUBLE) / 100
FROM shopper GROUP BY gender
UNION ALL
SELECT 'promotion', coalesce(CAST(newsletter AS VARCHAR), 'null') || '/' || coalesce(CAST(voucher AS VARCHAR), 'null'),
       CASE WHEN newsletter = 1 THEN 'Si' ELSE 'No' END || '/' || CASE WHEN voucher = 1 THEN 'Si' ELSE 'No' END,
       count(*), CAST(((CAST((sum(total_spend)) * 100 AS HUGEINT) * 200 + CAST((count(total_spend)) * 100 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 100 AS HUGEINT))) AS DOUBLE) / 100,
       CAST(((CAST((sum(purchase_count)) * 1 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1 AS HUGEINT))) AS DOUBLE) / 100
FROM shopper GROUP BY newsletter, voucher
