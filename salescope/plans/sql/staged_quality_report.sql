WITH r AS (
SELECT 'missing' AS check_name, 'customer_id' AS subject, count(*) FILTER (WHERE customer_id IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'age' AS subject, count(*) FILTER (WHERE age IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'gender' AS subject, count(*) FILTER (WHERE gender IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'total_spend' AS subject, count(*) FILTER (WHERE total_spend IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'purchase_count' AS subject, count(*) FILTER (WHERE purchase_count IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'purchase_date' AS subject, count(*) FILTER (WHERE purchase_date IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'amount' AS subject, count(*) FILTER (WHERE amount IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'payment_id' AS subject, count(*) FILTER (WHERE payment_id IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'session_seconds' AS subject, count(*) FILTER (WHERE session_seconds IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'channel_id' AS subject, count(*) FILTER (WHERE channel_id IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'newsletter' AS subject, count(*) FILTER (WHERE newsletter IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'missing' AS check_name, 'voucher' AS subject, count(*) FILTER (WHERE voucher IS NULL) AS rows FROM staged_sale
UNION ALL
SELECT 'domain' AS check_name, 'gender' AS subject, count(*) FILTER (WHERE gender NOT IN (0, 1)) AS rows FROM staged_sale
UNION ALL
SELECT 'domain' AS check_name, 'payment_id' AS subject, count(*) FILTER (WHERE payment_id NOT IN (0, 1, 2)) AS rows FROM staged_sale
UNION ALL
SELECT 'domain' AS check_name, 'channel_id' AS subject, count(*) FILTER (WHERE channel_id NOT IN (0, 1, 2, 3, 4)) AS rows FROM staged_sale
UNION ALL
SELECT 'domain' AS check_name, 'newsletter' AS subject, count(*) FILTER (WHERE newsletter NOT IN (0, 1)) AS rows FROM staged_sale
UNION ALL
SELECT 'domain' AS check_name, 'voucher' AS subject, count(*) FILTER (WHERE voucher NOT IN (0, 1)) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'age' AS subject, count(*) FILTER (WHERE NOT (age BETWEEN 18 AND 100)) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'gender' AS subject, count(*) FILTER (WHERE gender NOT IN (0, 1)) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'total_spend' AS subject, count(*) FILTER (WHERE total_spend <= 0) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'purchase_count' AS subject, count(*) FILTER (WHERE purchase_count < 1) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'newsletter' AS subject, count(*) FILTER (WHERE newsletter NOT IN (0, 1)) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'voucher' AS subject, count(*) FILTER (WHERE voucher NOT IN (0, 1)) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'purchase_date' AS subject, count(*) FILTER (WHERE NOT (purchase_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'amount' AS subject, count(*) FILTER (WHERE amount <= 0) AS rows FROM staged_sale
UNION ALL
SELECT 'constraint' AS check_name, 'session_seconds' AS subject, count(*) FILTER (WHERE session_seconds <= 0) AS rows FROM staged_sale
UNION ALL
SELECT 'key', 'customer_id', coalesce(sum(n), 0) FROM (SELECT customer_id, count(*) AS n FROM staged_sale WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'catalogue', 'payment_id', count(*) FROM staged_sale s WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payment_method)
UNION ALL
SELECT 'catalogue', 'channel_id', count(*) FROM staged_sale s WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM sales_channel)
)
SELECT check_name, subject, CAST(rows AS BIGINT) AS rows, CAST(((CAST((100 * rows) * 1 AS HUGEINT) * 200 + CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM r
