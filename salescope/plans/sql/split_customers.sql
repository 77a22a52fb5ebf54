SELECT customer_id, age, gender, total_spend, purchase_count, newsletter, voucher FROM staged_sale
