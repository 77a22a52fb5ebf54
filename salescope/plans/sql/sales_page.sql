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
), o AS (
  SELECT row_number() OVER (ORDER BY purchase_date, customer_id, purchase_id) AS position,
         purchase_id, purchase_date, customer_id, amount, payment_name, channel_name
  FROM v)
SELECT o.*, (SELECT count(*) FROM v) AS total_rows,
       1000 + (SELECT count(*) FROM o WHERE position BETWEEN 1001 AND 1200) < (SELECT count(*) FROM v) AS has_more
FROM o WHERE position BETWEEN 1001 AND 1200
