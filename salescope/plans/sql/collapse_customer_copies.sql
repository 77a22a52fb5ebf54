WITH t AS (SELECT customer_id, age, gender, total_spend, purchase_count, newsletter, voucher, count(*) AS copies FROM staged_sale WHERE customer_id IS NOT NULL GROUP BY ALL),
n AS (SELECT customer_id, count(*) AS k FROM t GROUP BY customer_id)
SELECT t.customer_id, t.age, t.gender, t.total_spend, t.purchase_count, t.newsletter, t.voucher, copies, k > 1 AS conflict FROM t JOIN n USING (customer_id)
