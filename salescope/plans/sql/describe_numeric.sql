SELECT 'age' AS column_name, count(age) AS n, sign(sum(age)) * (CAST(((CAST((abs(sum(age))) * 1000 AS HUGEINT) * 200 + CAST((count(age)) * 1000 AS HUGEINT)) // (2 * CAST((count(age)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       round(quantile_cont(CAST(age AS DOUBLE), 0.5), 2)::DOUBLE AS median,
       round((SELECT age FROM staged_sale WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1), 2)::DOUBLE AS mode,
       round(stddev_samp(CAST(age AS DOUBLE)), 2) AS std, round(min(age), 2)::DOUBLE AS min, round(max(age), 2)::DOUBLE AS max
FROM staged_sale
UNION ALL
SELECT 'total_spend' AS column_name, count(total_spend) AS n, sign(sum(total_spend)) * (CAST(((CAST((abs(sum(total_spend))) * 1000 AS HUGEINT) * 200 + CAST((count(total_spend)) * 1000 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       round(quantile_cont(CAST(total_spend AS DOUBLE), 0.5), 2)::DOUBLE AS median,
       round((SELECT total_spend FROM staged_sale WHERE total_spend IS NOT NULL GROUP BY total_spend ORDER BY count(*) DESC, total_spend LIMIT 1), 2)::DOUBLE AS mode,
       round(stddev_samp(CAST(total_spend AS DOUBLE)), 2) AS std, round(min(total_spend), 2)::DOUBLE AS min, round(max(total_spend), 2)::DOUBLE AS max
FROM staged_sale
UNION ALL
SELECT 'purchase_count' AS column_name, count(purchase_count) AS n, sign(sum(purchase_count)) * (CAST(((CAST((abs(sum(purchase_count))) * 1000 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1000 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       round(quantile_cont(CAST(purchase_count AS DOUBLE), 0.5), 2)::DOUBLE AS median,
       round((SELECT purchase_count FROM staged_sale WHERE purchase_count IS NOT NULL GROUP BY purchase_count ORDER BY count(*) DESC, purchase_count LIMIT 1), 2)::DOUBLE AS mode,
       round(stddev_samp(CAST(purchase_count AS DOUBLE)), 2) AS std, round(min(purchase_count), 2)::DOUBLE AS min, round(max(purchase_count), 2)::DOUBLE AS max
FROM staged_sale
UNION ALL
SELECT 'amount' AS column_name, count(amount) AS n, sign(sum(amount)) * (CAST(((CAST((abs(sum(amount))) * 1000 AS HUGEINT) * 200 + CAST((count(amount)) * 1000 AS HUGEINT)) // (2 * CAST((count(amount)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.5), 2)::DOUBLE AS median,
       round((SELECT amount FROM staged_sale WHERE amount IS NOT NULL GROUP BY amount ORDER BY count(*) DESC, amount LIMIT 1), 2)::DOUBLE AS mode,
       round(stddev_samp(CAST(amount AS DOUBLE)), 2) AS std, round(min(amount), 2)::DOUBLE AS min, round(max(amount), 2)::DOUBLE AS max
FROM staged_sale
UNION ALL
SELECT 'session_seconds' AS column_name, count(session_seconds) AS n, sign(sum(session_seconds)) * (CAST(((CAST((abs(sum(session_seconds))) * 1000 AS HUGEINT) * 200 + CAST((count(session_seconds)) * 1000 AS HUGEINT)) // (2 * CAST((count(session_seconds)) * 1000 AS HUGEINT))) AS DOUBLE) / 100) AS mean,
       round(quantile_cont(CAST(session_seconds AS DOUBLE), 0.5), 2)::DOUBLE AS median,
       round((SELECT session_seconds FROM staged_sale WHERE session_seconds IS NOT NULL GROUP BY session_seconds ORDER BY count(*) DESC, session_seconds LIMIT 1), 2)::DOUBLE AS mode,
       round(stddev_samp(CAST(session_seconds AS DOUBLE)), 2) AS std, round(min(session_seconds), 2)::DOUBLE AS min, round(max(session_seconds), 2)::DOUBLE AS max
FROM staged_sale
