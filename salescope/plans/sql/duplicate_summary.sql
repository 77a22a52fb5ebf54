SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, age, gender, total_spend, purchase_count, purchase_date, amount, payment_id, session_seconds, channel_id, newsletter, voucher FROM staged_sale)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM staged_sale)) AS duplicate_keys,
       count(DISTINCT customer_id) AS distinct_keys
FROM staged_sale
