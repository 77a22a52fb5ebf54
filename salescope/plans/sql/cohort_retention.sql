WITH sales AS (
  SELECT p.customer_id, date_trunc('month', p.purchase_date) AS month, p.amount
  FROM shop_purchase p
  JOIN shopper USING (customer_id) JOIN payment_method USING (payment_id) JOIN sales_channel USING (channel_id)
), firsts AS (
  SELECT customer_id, min(month) AS cohort FROM sales GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(22, 3)) AS amount,
       CAST(round(100 * CAST(count(DISTINCT customer_id) AS DECIMAL(18, 6)) / cohort_size, 2) AS DOUBLE) AS retention
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
