SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE customer_id IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE age IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE gender IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'total_spend' AS column_name, count(*) FILTER (WHERE total_spend IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE total_spend IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'purchase_count' AS column_name, count(*) FILTER (WHERE purchase_count IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE purchase_count IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'purchase_date' AS column_name, count(*) FILTER (WHERE purchase_date IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE purchase_date IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE amount IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE payment_id IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'session_seconds' AS column_name, count(*) FILTER (WHERE session_seconds IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE session_seconds IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'channel_id' AS column_name, count(*) FILTER (WHERE channel_id IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE channel_id IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'newsletter' AS column_name, count(*) FILTER (WHERE newsletter IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE newsletter IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
UNION ALL
SELECT 'voucher' AS column_name, count(*) FILTER (WHERE voucher IS NULL) AS missing, CAST(((CAST((100 * count(*) FILTER (WHERE voucher IS NULL)) * 1 AS HUGEINT) * 200 + CAST((count(*)) * 1 AS HUGEINT)) // (2 * CAST((count(*)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct FROM staged_sale
