WITH c AS (
  SELECT count(*) AS checked,
         count(*) FILTER (WHERE abs(amount * purchase_count - total_spend) <= 0.0005 * abs(purchase_count)) AS matches
  FROM staged_sale
  WHERE amount IS NOT NULL AND total_spend IS NOT NULL AND purchase_count IS NOT NULL AND purchase_count <> 0)
SELECT checked, matches, CASE WHEN checked > 0 THEN CAST(((CAST((100 * matches) * 1 AS HUGEINT) * 200 + CAST((checked) * 1 AS HUGEINT)) // (2 * CAST((checked) * 1 AS HUGEINT))) AS DOUBLE) / 100 END AS pct FROM c
