SELECT 'gender' AS column_name, code, CASE code WHEN 0 THEN 'Masculino' WHEN 1 THEN 'Femenino' END AS label, rows, CAST(((CAST((100 * rows) * 1 AS HUGEINT) * 200 + CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM (SELECT CAST(gender AS SMALLINT) AS code, count(*) AS rows FROM staged_sale WHERE gender IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'payment_id' AS column_name, code, (SELECT payment_name FROM payment_method m WHERE m.payment_id = code) AS label, rows, CAST(((CAST((100 * rows) * 1 AS HUGEINT) * 200 + CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM (SELECT CAST(payment_id AS SMALLINT) AS code, count(*) AS rows FROM staged_sale WHERE payment_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'channel_id' AS column_name, code, (SELECT channel_name FROM sales_channel m WHERE m.channel_id = code) AS label, rows, CAST(((CAST((100 * rows) * 1 AS HUGEINT) * 200 + CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM (SELECT CAST(channel_id AS SMALLINT) AS code, count(*) AS rows FROM staged_sale WHERE channel_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'newsletter' AS column_name, code, CASE code WHEN 0 THEN 'No' WHEN 1 THEN 'Si' END AS label, rows, CAST(((CAST((100 * rows) * 1 AS HUGEINT) * 200 + CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM (SELECT CAST(newsletter AS SMALLINT) AS code, count(*) AS rows FROM staged_sale WHERE newsletter IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'voucher' AS column_name, code, CASE code WHEN 0 THEN 'No' WHEN 1 THEN 'Si' END AS label, rows, CAST(((CAST((100 * rows) * 1 AS HUGEINT) * 200 + CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM staged_sale)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS pct
FROM (SELECT CAST(voucher AS SMALLINT) AS code, count(*) AS rows FROM staged_sale WHERE voucher IS NOT NULL GROUP BY 1)
