WITH r AS (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM shop_purchase GROUP BY customer_id)
SELECT s.customer_id, s.purchase_count AS supplied_purchases, coalesce(r.n, 0) AS recorded_purchases,
       s.total_spend AS supplied_spend, CAST(coalesce(r.total, 0) AS DECIMAL(22,3)) AS recorded_amount,
       coalesce(r.n, 0) = s.purchase_count AS count_matches,
       CAST(s.total_spend - coalesce(r.total, 0) AS DECIMAL(23,3)) AS spend_gap
FROM shopper s LEFT JOIN r USING (customer_id)
