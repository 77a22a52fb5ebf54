WITH d AS (SELECT DISTINCT customer_id, age, gender, total_spend, purchase_count, purchase_date, amount, payment_id, session_seconds, channel_id, newsletter, voucher FROM staged_sale),
k AS (SELECT customer_id, count(*) AS rows FROM staged_sale GROUP BY customer_id),
dk AS (SELECT customer_id, count(*) AS distinct_rows FROM d GROUP BY customer_id)
SELECT k.customer_id, rows, distinct_rows,
       CASE WHEN k.customer_id IS NULL THEN 'null' WHEN distinct_rows = 1 THEN 'copies' ELSE 'conflict' END AS kind
FROM k JOIN dk ON k.customer_id IS NOT DISTINCT FROM dk.customer_id
WHERE k.customer_id IS NULL OR rows > 1
