SELECT 'age' AS variable, sign(sum(age)) * (CAST(((CAST((abs(sum(age))) * 1000 AS HUGEINT) * 200 + CAST((count(age)) * 1000 AS HUGEINT)) // (2 * CAST((count(age)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       quantile_cont(CAST(age AS DOUBLE), 0.5)::DOUBLE AS median,
       (SELECT age FROM shopper WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1)::DOUBLE AS mode,
       round(stddev_samp(CAST(age AS DOUBLE)), 2) AS std, min(age)::DOUBLE AS min, max(age)::DOUBLE AS max
FROM shopper
UNION ALL
SELECT 'total_spend' AS variable, sign(sum(total_spend)) * (CAST(((CAST((abs(sum(total_spend))) * 1000 AS HUGEINT) * 200 + CAST((count(total_spend)) * 1000 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       quantile_cont(CAST(total_spend AS DOUBLE), 0.5)::DOUBLE AS median,
       (SELECT total_spend FROM shopper WHERE total_spend IS NOT NULL GROUP BY total_spend ORDER BY count(*) DESC, total_spend LIMIT 1)::DOUBLE AS mode,
       round(stddev_samp(CAST(total_spend AS DOUBLE)), 2) AS std, min(total_spend)::DOUBLE AS min, max(total_spend)::DOUBLE AS max
FROM shopper
UNION ALL
SELECT 'purchase_count' AS variable, sign(sum(purchase_count)) * (CAST(((CAST((abs(sum(purchase_count))) * 1000 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1000 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       quantile_cont(CAST(purchase_count AS DOUBLE), 0.5)::DOUBLE AS median,
       (SELECT purchase_count FROM shopper WHERE purchase_count IS NOT NULL GROUP BY purchase_count ORDER BY count(*) DESC, purchase_count LIMIT 1)::DOUBLE AS mode,
       round(stddev_samp(CAST(purchase_count AS DOUBLE)), 2) AS std, min(purchase_count)::DOUBLE AS min, max(purchase_count)::DOUBLE AS max
FROM shopper
UNION ALL
SELECT 'amount' AS variable, sign(sum(amount)) * (CAST(((CAST((abs(sum(amount))) * 1000 AS HUGEINT) * 200 + CAST((count(amount)) * 1000 AS HUGEINT)) // (2 * CAST((count(amount)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       quantile_cont(CAST(amount AS DOUBLE), 0.5)::DOUBLE AS median,
       (SELECT amount FROM shop_purchase WHERE amount IS NOT NULL GROUP BY amount ORDER BY count(*) DESC, amount LIMIT 1)::DOUBLE AS mode,
       round(stddev_samp(CAST(amount AS DOUBLE)), 2) AS std, min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max
FROM shop_purchase
UNION ALL
SELECT 'session_seconds' AS variable, sign(sum(session_seconds)) * (CAST(((CAST((abs(sum(session_seconds))) * 1000 AS HUGEINT) * 200 + CAST((count(session_seconds)) * 1000 AS HUGEINT)) // (2 * CAST((count(session_seconds)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       quantile_cont(CAST(session_seconds AS DOUBLE), 0.5)::DOUBLE AS median,
       (SELECT session_seconds FROM shop_purchase WHERE session_seconds IS NOT NULL GROUP BY session_seconds ORDER BY count(*) DESC, session_seconds LIMIT 1)::DOUBLE AS mode,
       round(stddev_samp(CAST(session_seconds AS DOUBLE)), 2) AS std, min(session_seconds)::DOUBLE AS min, max(session_seconds)::DOUBLE AS max
FROM shop_purchase
