WITH pts AS (SELECT CAST(age AS DOUBLE) AS x, CAST(total_spend AS DOUBLE) AS y FROM shopper
  WHERE age IS NOT NULL AND total_spend IS NOT NULL), pr AS (
  SELECT count(*) AS n, covar_samp(x, y) AS cov, var_samp(x) AS vx, var_samp(y) AS vy FROM pts),
rr AS (SELECT n, CASE WHEN vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS r FROM pr),
pp AS (
  SELECT n, r, CASE WHEN r IS NULL OR n < 2 THEN NULL WHEN n = 2 THEN 1.0 WHEN r * r >= 1 THEN 0.0
    ELSE greatest(0.0, least(1.0, 1 - (
      SELECT sum(exp((0.5 + k) * ln(r * r) + ((n - 2) / 2.0) * ln(1 - r * r) + lgamma(0.5 + (n - 2) / 2.0 + k)
                     - lgamma(1.5 + k) - lgamma((n - 2) / 2.0)))
      FROM range(0, 4000) t(k)))) END AS pval
  FROM rr)
SELECT 'edad' AS variable_x, 'venta_total' AS variable_y, round(r, 4) AS r, round(pval, 6) AS p,
       pval < 0.05 AS significant, n FROM pp
