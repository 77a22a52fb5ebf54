WITH q AS (
SELECT 'age' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM staged_sale WHERE age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS outliers,
       (SELECT count(*) FROM staged_sale) AS total
FROM (SELECT CAST(quantile_cont(CAST(age AS DOUBLE), 0.25) AS DECIMAL(24,6)) AS q1, CAST(quantile_cont(CAST(age AS DOUBLE), 0.75) AS DECIMAL(24,6)) AS q3 FROM staged_sale)
UNION ALL
SELECT 'total_spend' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM staged_sale WHERE total_spend < q1 - 1.5 * (q3 - q1) OR total_spend > q3 + 1.5 * (q3 - q1)) AS outliers,
       (SELECT count(*) FROM staged_sale) AS total
FROM (SELECT CAST(quantile_cont(CAST(total_spend AS DOUBLE), 0.25) AS DECIMAL(24,6)) AS q1, CAST(quantile_cont(CAST(total_spend AS DOUBLE), 0.75) AS DECIMAL(24,6)) AS q3 FROM staged_sale)
UNION ALL
SELECT 'purchase_count' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM staged_sale WHERE purchase_count < q1 - 1.5 * (q3 - q1) OR purchase_count > q3 + 1.5 * (q3 - q1)) AS outliers,
       (SELECT count(*) FROM staged_sale) AS total
FROM (SELECT CAST(quantile_cont(CAST(purchase_count AS DOUBLE), 0.25) AS DECIMAL(24,6)) AS q1, CAST(quantile_cont(CAST(purchase_count AS DOUBLE), 0.75) AS DECIMAL(24,6)) AS q3 FROM staged_sale)
UNION ALL
SELECT 'amount' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM staged_sale WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS outliers,
       (SELECT count(*) FROM staged_sale) AS total
FROM (SELECT CAST(quantile_cont(CAST(amount AS DOUBLE), 0.25) AS DECIMAL(24,6)) AS q1, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.75) AS DECIMAL(24,6)) AS q3 FROM staged_sale)
UNION ALL
SELECT 'session_seconds' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM staged_sale WHERE session_seconds < q1 - 1.5 * (q3 - q1) OR session_seconds > q3 + 1.5 * (q3 - q1)) AS outliers,
       (SELECT count(*) FROM staged_sale) AS total
FROM (SELECT CAST(quantile_cont(CAST(session_seconds AS DOUBLE), 0.25) AS DECIMAL(24,6)) AS q1, CAST(quantile_cont(CAST(session_seconds AS DOUBLE), 0.75) AS DECIMAL(24,6)) AS q3 FROM staged_sale)
)
SELECT column_name, round(q1, 2)::DOUBLE AS q1, round(q3, 2)::DOUBLE AS q3, round(lower, 2)::DOUBLE AS lower,
       round(upper, 2)::DOUBLE AS upper, outliers, CAST(((CAST((100 * outliers) * 1 AS HUGEINT) * 200 + CAST((total) * 1 AS HUGEINT)) // (2 * CAST((total) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM q
