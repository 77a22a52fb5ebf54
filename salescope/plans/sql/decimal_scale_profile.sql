WITH v AS (
  SELECT 'total_spend' AS column_name, CAST(total_spend AS DECIMAL(18,3)) AS x FROM staged_sale WHERE total_spend IS NOT NULL
  UNION ALL SELECT 'amount', CAST(amount AS DECIMAL(18,3)) FROM staged_sale WHERE amount IS NOT NULL)
SELECT column_name, CASE WHEN x = round(x, 0) THEN 0 WHEN x = round(x, 1) THEN 1 WHEN x = round(x, 2) THEN 2 ELSE 3 END AS decimals,
       count(*) AS rows
FROM v GROUP BY ALL
