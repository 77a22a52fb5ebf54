SELECT purchase_id, 'customer' AS foreign_key, CAST(customer_id AS BIGINT) AS value FROM shop_purchase
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper)
UNION ALL
SELECT purchase_id, 'payment', CAST(payment_id AS BIGINT) FROM shop_purchase
WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payment_method)
UNION ALL
SELECT purchase_id, 'channel', CAST(channel_id AS BIGINT) FROM shop_purchase
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM sales_channel)
