WITH r AS (
SELECT 'not_null:customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:age' AS rule, count(*) FILTER (WHERE age IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:gender' AS rule, count(*) FILTER (WHERE gender IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:total_spend' AS rule, count(*) FILTER (WHERE total_spend IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:purchase_count' AS rule, count(*) FILTER (WHERE purchase_count IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:purchase_date' AS rule, count(*) FILTER (WHERE purchase_date IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:amount' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:payment_id' AS rule, count(*) FILTER (WHERE payment_id IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:session_seconds' AS rule, count(*) FILTER (WHERE session_seconds IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:channel_id' AS rule, count(*) FILTER (WHERE channel_id IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:newsletter' AS rule, count(*) FILTER (WHERE newsletter IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'not_null:voucher' AS rule, count(*) FILTER (WHERE voucher IS NULL) AS violations FROM staged_sale
UNION ALL
SELECT 'check:age' AS rule, count(*) FILTER (WHERE NOT (age BETWEEN 18 AND 100)) AS violations FROM staged_sale
UNION ALL
SELECT 'check:gender' AS rule, count(*) FILTER (WHERE gender NOT IN (0, 1)) AS violations FROM staged_sale
UNION ALL
SELECT 'check:total_spend' AS rule, count(*) FILTER (WHERE total_spend <= 0) AS violations FROM staged_sale
UNION ALL
SELECT 'check:purchase_count' AS rule, count(*) FILTER (WHERE purchase_count < 1) AS violations FROM staged_sale
UNION ALL
SELECT 'check:newsletter' AS rule, count(*) FILTER (WHERE newsletter NOT IN (0, 1)) AS violations FROM staged_sale
UNION ALL
SELECT 'check:voucher' AS rule, count(*) FILTER (WHERE voucher NOT IN (0, 1)) AS violations FROM staged_sale
UNION ALL
SELECT 'check:purchase_date' AS rule, count(*) FILTER (WHERE NOT (purchase_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')) AS violations FROM staged_sale
UNION ALL
SELECT 'check:amount' AS rule, count(*) FILTER (WHERE amount <= 0) AS violations FROM staged_sale
UNION ALL
SELECT 'check:session_seconds' AS rule, count(*) FILTER (WHERE session_seconds <= 0) AS violations FROM staged_sale
)
SELECT rule, violations, violations = 0 AS ok FROM r
