WITH sales AS (
    SELECT p.customer_id, p.purchase_date, p.purchase_id, p.channel_id
    FROM shop_purchase p JOIN shopper USING (customer_id) JOIN payment_method USING (payment_id) JOIN sales_channel USING (channel_id)
), steps AS (
    SELECT customer_id, channel_id AS to_channel,
           lag(channel_id) OVER w AS from_channel,
           date_diff('day', lag(purchase_date) OVER w, purchase_date) AS days
    FROM sales
    WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date, purchase_id)
), moves AS (
    SELECT from_channel, to_channel, count(*) AS steps, count(DISTINCT customer_id) AS customers, sum(days) AS days
    FROM steps WHERE from_channel IS NOT NULL GROUP BY ALL
)
SELECT from_channel, to_channel, f.channel_name AS from_name, t.channel_name AS to_name, steps, customers,
       floor((200 * 100 * steps / sum(steps) OVER (PARTITION BY from_channel) + 1) / 2) / 100 AS share,
       floor((200 * days / steps + 1) / 2) / 100 AS mean_days
FROM moves JOIN sales_channel f ON f.channel_id = from_channel JOIN sales_channel t ON t.channel_id = to_channel
