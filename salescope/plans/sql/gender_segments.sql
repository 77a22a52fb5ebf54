SELECT gender, CASE WHEN gender = 1 THEN 'Femenino' ELSE 'Masculino' END AS gender_name,
       count(*) AS customers,
       CAST(((CAST((sum(age)) * 1 AS HUGEINT) * 20 + CAST((count(age)) * 1 AS HUGEINT)) // (2 * CAST((count(age)) * 1 AS HUGEINT))) AS DOUBLE) / 10 AS mean_age,
       CAST(((CAST((sum(total_spend)) * 100 AS HUGEINT) * 200 + CAST((count(total_spend)) * 100 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 100 AS HUGEINT))) AS DOUBLE) / 100 AS mean_spend,
       CAST(((CAST((sum(purchase_count)) * 1 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS mean_purchases,
       CAST(round(sum(total_spend), 2) AS DOUBLE) AS segment_spend
FROM shopper GROUP BY gender
