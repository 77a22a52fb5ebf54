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
), m AS (
  SELECT 'month' AS distribution, CAST(month AS VARCHAR) AS category, (['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'])[month] AS label, count(*) AS n,
         CAST(round(sum(amount), 2) AS DOUBLE) AS amount, CAST(NULL AS DOUBLE) AS pct
  FROM v GROUP BY month),
pg AS (SELECT payment_name, count(*) AS n, sum(amount) AS total FROM v GROUP BY payment_name),
cg AS (SELECT channel_name, count(*) AS n, sum(amount) AS total FROM v GROUP BY channel_name),
ng AS (SELECT newsletter AS code, count(*) AS n FROM shopper GROUP BY newsletter),
vg AS (SELECT voucher AS code, count(*) AS n FROM shopper GROUP BY voucher)
SELECT * FROM m
UNION ALL SELECT 'payment', payment_name, payment_name, n, CAST(round(total, 2) AS DOUBLE),
       CAST(((CAST((100 * n) * 1 AS HUGEINT) * 200 + CAST((sum(n) OVER ()) * 1 AS HUGEINT)) // (2 * CAST((sum(n) OVER ()) * 1 AS HUGEINT))) AS DOUBLE) / 100 FROM pg
UNION ALL SELECT 'channel', channel_name, channel_name, n, CAST(round(total, 2) AS DOUBLE),
       CAST(((CAST((100 * n) * 1 AS HUGEINT) * 200 + CAST((sum(n) OVER ()) * 1 AS HUGEINT)) // (2 * CAST((sum(n) OVER ()) * 1 AS HUGEINT))) AS DOUBLE) / 100 FROM cg
UNION ALL SELECT 'newsletter', coalesce(CAST(code AS VARCHAR), 'null'), CASE WHEN code = 1 THEN 'Si' ELSE 'No' END, n,
       NULL, CAST(((CAST((100 * n) * 1 AS HUGEINT) * 200 + CAST((sum(n) OVER ()) * 1 AS HUGEINT)) // (2 * CAST((sum(n) OVER ()) * 1 AS HUGEINT))) AS DOUBLE) / 100 FROM ng
UNION ALL SELECT 'voucher', coalesce(CAST(code AS VARCHAR), 'null'), CASE WHEN code = 1 THEN 'Si' ELSE 'No' END, n,
       NULL, CAST(((CAST((100 * n) * 1 AS HUGEINT) * 200 + CAST((sum(n) OVER ()) * 1 AS HUGEINT)) // (2 * CAST((sum(n) OVER ()) * 1 AS HUGEINT))) AS DOUBLE) / 100 FROM vg
