SELECT customer_id, CASE WHEN gender = 1 THEN 'Femenino' ELSE 'Masculino' END AS gender_name,
       CASE WHEN newsletter = 1 THEN 'Si' ELSE 'No' END AS newsletter_name,
       CASE WHEN voucher = 1 THEN 'Si' ELSE 'No' END AS voucher_name
FROM shopper
