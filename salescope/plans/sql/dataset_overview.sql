SELECT count(*) AS rows, 12 AS columns, min(purchase_date) AS first_date, max(purchase_date) AS last_date FROM staged_sale
