SELECT p.customer_id, p.purchase_date, p.payment_id, p.channel_id,
       count(*) AS purchases, CAST(sum(p.amount) AS DECIMAL(22, 3)) AS amount
FROM shop_purchase p
JOIN shopper USING (customer_id) JOIN payment_method USING (payment_id) JOIN sales_channel USING (channel_id)
GROUP BY ALL
