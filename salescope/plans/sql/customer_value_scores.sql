WITH measures AS (
  SELECT p.customer_id,
         CAST(date_diff('day', max(p.purchase_date), (
           SELECT max(q.purchase_date) FROM shop_purchase q
           JOIN shopper USING (customer_id) JOIN payment_method USING (payment_id) JOIN sales_channel USING (channel_id)
         )) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         CAST(sum(p.amount) AS DECIMAL(22, 3)) AS monetary
  FROM shop_purchase p
  JOIN shopper USING (customer_id) JOIN payment_method USING (payment_id) JOIN sales_channel USING (channel_id)
  GROUP BY p.customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM measures
