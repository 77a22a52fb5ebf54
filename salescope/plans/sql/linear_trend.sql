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
), pts AS (
  SELECT CAST(age AS DOUBLE) AS x, CAST(total_spend AS DOUBLE) AS y FROM shopper
  WHERE customer_id IN (SELECT customer_id FROM v) AND age IS NOT NULL AND total_spend IS NOT NULL),
m AS (SELECT count(*) AS n, covar_samp(x, y) AS cov, var_samp(x) AS vx, var_samp(y) AS vy,
             avg(x) AS mx, avg(y) AS my, min(x) AS lo, max(x) AS hi FROM pts),
l AS (SELECT *, CASE WHEN vx > 0 THEN cov / vx END AS slope FROM m)
SELECT n, CASE WHEN vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS r,
       slope, my - slope * mx AS intercept, CAST(lo AS INTEGER) AS min_age, CAST(hi AS INTEGER) AS max_age,
       my - slope * mx + slope * lo AS fit_at_min, my - slope * mx + slope * hi AS fit_at_max
FROM l
