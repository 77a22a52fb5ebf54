WITH r AS (
  SELECT 'Edad entre 18 y 100' AS rule, count(*) FILTER (WHERE age < 18 OR age > 100) AS rows FROM staged_sale
  UNION ALL SELECT 'Montos estrictamente positivos', count(*) FILTER (WHERE total_spend <= 0 OR amount <= 0) FROM staged_sale
  UNION ALL SELECT 'Fecha dentro del anio 2021', count(*) FILTER (WHERE purchase_date IS NULL OR year(purchase_date) <> 2021) FROM staged_sale
  UNION ALL SELECT 'N_Compras mayor o igual a 1', count(*) FILTER (WHERE purchase_count < 1) FROM staged_sale)
SELECT rule, rows, CASE WHEN rows = 0 THEN 'OK' ELSE 'REVISAR' END AS status FROM r
