WITH v AS (
  SELECT p.purchase_id, p.customer_id, p.purchase_date, p.amount, p.payment_id, p.channel_id,
         p.session_seconds, s.age, s.gender, s.total_spend, s.purchase_count, s.newsletter,
         s.voucher, pm.payment_name, pm.is_cash, c.channel_name, c.is_online,
         CAST(month(p.purchase_date) AS SMALLINT) AS month,
         strftime(p.purchase_date, '%Y-%m') AS year_month,
         CASE WHEN s.gender = 1 THEN 'Femenino' ELSE 'Masculino' END AS gender_name,
         CASE WHEN s.newsletter = 1 THEN 'Si' ELSE 'No' END AS newsletter_name,
         CASE WHEN s.voucher = 1 THEN 'Si' ELSE 'No' END AS voucher_name
  FROM shop_purchase p
  JOIN shopper s ON s.customer_id = p.customer_id
  JOIN payment_method pm ON pm.payment_id = p.payment_id
  JOIN sales_channel c ON c.channel_id = p.channel_id
), g AS (
  SELECT CASE WHEN is_cash THEN 'Efectivo (contra entrega)' ELSE 'Tarjeta (credito o debito)' END AS group_name,
         count(*) AS purchases, sum(amount) AS total
  FROM v GROUP BY 1)
SELECT group_name, purchases, CAST(round(total, 2) AS DOUBLE) AS amount,
       CAST(((CAST((100 * total) * 1000 AS HUGEINT) * 200 + CAST((sum(total) OVER ()) * 1000 AS HUGEINT)) // (2 * CAST((sum(total) OVER ()) * 1000 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM g
