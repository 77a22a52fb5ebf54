WITH m AS (
  SELECT 'customer_rows' AS metric, CAST((SELECT count(*) FROM staged_sale) AS DECIMAL(38,3)) AS expected, CAST((SELECT count(*) FROM shopper) AS DECIMAL(38,3)) AS actual
  UNION ALL SELECT 'purchase_rows', (SELECT count(*) FROM staged_sale), (SELECT count(*) FROM shop_purchase)
  UNION ALL SELECT 'total_spend', (SELECT sum(total_spend) FROM staged_sale), (SELECT sum(total_spend) FROM shopper)
  UNION ALL SELECT 'amount', (SELECT sum(amount) FROM staged_sale), (SELECT sum(amount) FROM shop_purchase))
SELECT metric, expected, actual, coalesce(expected = actual, false) AS ok FROM m
