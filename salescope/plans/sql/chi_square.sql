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
), cells AS (SELECT x.rw, y.cl, CAST(coalesce(g.o, 0) AS DOUBLE) AS o
  FROM (SELECT DISTINCT channel_name AS rw FROM v) x, (SELECT DISTINCT payment_name AS cl FROM v) y
  LEFT JOIN (SELECT channel_name AS rw, payment_name AS cl, count(*) AS o FROM v GROUP BY ALL) g
    ON g.rw = x.rw AND g.cl = y.cl),
f AS (
  SELECT *, sum(o) OVER (PARTITION BY rw) AS rt, sum(o) OVER (PARTITION BY cl) AS ct, sum(o) OVER () AS nn
  FROM cells),
d AS (SELECT count(DISTINCT rw) AS r, count(DISTINCT cl) AS c, sum(o) AS n FROM cells),
s AS (
  SELECT CAST(d.n AS BIGINT) AS n, CAST(d.r AS INTEGER) AS r, CAST(d.c AS INTEGER) AS c,
         CAST((d.r - 1) * (d.c - 1) AS INTEGER) AS dof,
         sum(CASE WHEN (d.r - 1) * (d.c - 1) = 1
                  THEN power(greatest(abs(o - rt * ct / nn) - 0.5, 0), 2) / (rt * ct / nn)
                  ELSE power(o - rt * ct / nn, 2) / (rt * ct / nn) END) AS chi2
  FROM f, d GROUP BY d.n, d.r, d.c),
pv AS (
  SELECT s.*, CASE WHEN dof = 0 OR chi2 <= 0 THEN 1.0 ELSE greatest(0.0, least(1.0, 1 - (
    SELECT sum(exp((dof / 2.0 + k) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(dof / 2.0 + k + 1)))
    FROM range(0, 4000) t(k)))) END AS pval
  FROM s)
SELECT n, r, c, dof, round(chi2, 4) AS chi2, round(pval, 6) AS p,
       CASE WHEN least(r, c) > 1 THEN round(sqrt(chi2 / (n * (least(r, c) - 1))), 4) END AS cramers_v,
       pval < 0.05 AS significant
FROM pv
