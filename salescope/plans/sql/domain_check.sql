SELECT 'gender' AS column_name, found, allowed, list_sort(list_filter(found, lambda x: NOT list_contains(allowed, x))) AS invalid, nulls,
       CASE WHEN len(list_filter(found, lambda x: NOT list_contains(allowed, x))) = 0 AND nulls = 0 THEN 'OK' ELSE 'FALLA' END AS status
FROM (SELECT coalesce(list_sort(list(DISTINCT CAST(gender AS SMALLINT)) FILTER (WHERE gender IS NOT NULL)), []::SMALLINT[]) AS found,
             CAST([0, 1] AS SMALLINT[]) AS allowed, count(*) FILTER (WHERE gender IS NULL) AS nulls FROM staged_sale)
UNION ALL
SELECT 'payment_id' AS column_name, found, allowed, list_sort(list_filter(found, lambda x: NOT list_contains(allowed, x))) AS invalid, nulls,
       CASE WHEN len(list_filter(found, lambda x: NOT list_contains(allowed, x))) = 0 AND nulls = 0 THEN 'OK' ELSE 'FALLA' END AS status
FROM (SELECT coalesce(list_sort(list(DISTINCT CAST(payment_id AS SMALLINT)) FILTER (WHERE payment_id IS NOT NULL)), []::SMALLINT[]) AS found,
             CAST([0, 1, 2] AS SMALLINT[]) AS allowed, count(*) FILTER (WHERE payment_id IS NULL) AS nulls FROM staged_sale)
UNION ALL
SELECT 'channel_id' AS column_name, found, allowed, list_sort(list_filter(found, lambda x: NOT list_contains(allowed, x))) AS invalid, nulls,
       CASE WHEN len(list_filter(found, lambda x: NOT list_contains(allowed, x))) = 0 AND nulls = 0 THEN 'OK' ELSE 'FALLA' END AS status
FROM (SELECT coalesce(list_sort(list(DISTINCT CAST(channel_id AS SMALLINT)) FILTER (WHERE channel_id IS NOT NULL)), []::SMALLINT[]) AS found,
             CAST([0, 1, 2, 3, 4] AS SMALLINT[]) AS allowed, count(*) FILTER (WHERE channel_id IS NULL) AS nulls FROM staged_sale)
UNION ALL
SELECT 'newsletter' AS column_name, found, allowed, list_sort(list_filter(found, lambda x: NOT list_contains(allowed, x))) AS invalid, nulls,
       CASE WHEN len(list_filter(found, lambda x: NOT list_contains(allowed, x))) = 0 AND nulls = 0 THEN 'OK' ELSE 'FALLA' END AS status
FROM (SELECT coalesce(list_sort(list(DISTINCT CAST(newsletter AS SMALLINT)) FILTER (WHERE newsletter IS NOT NULL)), []::SMALLINT[]) AS found,
             CAST([0, 1] AS SMALLINT[]) AS allowed, count(*) FILTER (WHERE newsletter IS NULL) AS nulls FROM staged_sale)
UNION ALL
SELECT 'voucher' AS column_name, found, allowed, list_sort(list_filter(found, lambda x: NOT list_contains(allowed, x))) AS invalid, nulls,
       CASE WHEN len(list_filter(found, lambda x: NOT list_contains(allowed, x))) = 0 AND nulls = 0 THEN 'OK' ELSE 'FALLA' END AS status
FROM (SELECT coalesce(list_sort(list(DISTINCT CAST(voucher AS SMALLINT)) FILTER (WHERE voucher IS NOT NULL)), []::SMALLINT[]) AS found,
             CAST([0, 1] AS SMALLINT[]) AS allowed, count(*) FILTER (WHERE voucher IS NULL) AS nulls FROM staged_sale)
