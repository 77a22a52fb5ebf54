SELECT *, strftime(purchase_date, '%Y-%m') AS year_month FROM shop_purchase
