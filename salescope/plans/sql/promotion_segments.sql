SELECT newsletter, voucher,
       CASE WHEN newsletter = 1 THEN 'Si' ELSE 'No' END AS newsletter_name,
       CASE WHEN voucher = 1 THEN 'Si' ELSE 'No' END AS voucher_name,
       count(*) AS customers,
       CAST(((CAST((sum(total_spend)) * 100 AS HUGEINT) * 200 + CAST((count(total_spend)) * 100 AS HUGEINT)) // (2 * CAST((count(total_spend)) * 100 AS HUGEINT))) AS DOUBLE) / 100 AS mean_spend,
       CAST(((CAST((sum(purchase_count)) * 1 AS HUGEINT) * 200 + CAST((count(purchase_count)) * 1 AS HUGEINT)) // (2 * CAST((count(purchase_count)) * 1 AS HUGEINT))) AS DOUBLE) / 100 AS mean_purchases
FROM shopper GROUP BY newsletter, voucher
