SELECT p.* FROM shop_purchase p
WHERE NOT EXISTS (SELECT 1 FROM erasure_request e WHERE e.customer_id = p.customer_id)
