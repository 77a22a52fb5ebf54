SELECT 'No' AS state, count(*) FILTER (WHERE newsletter IS DISTINCT FROM 1) AS newsletter_customers,
       count(*) FILTER (WHERE voucher IS DISTINCT FROM 1) AS voucher_customers FROM shopper
UNION ALL
SELECT 'Si', count(*) FILTER (WHERE newsletter = 1), count(*) FILTER (WHERE voucher = 1) FROM shopper
