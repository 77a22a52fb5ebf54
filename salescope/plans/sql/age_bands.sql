SELECT customer_id, CASE WHEN age BETWEEN 18 AND 27 THEN '18-27' WHEN age BETWEEN 28 AND 37 THEN '28-37'
              WHEN age BETWEEN 38 AND 47 THEN '38-47' WHEN age BETWEEN 48 AND 57 THEN '48-57'
              WHEN age BETWEEN 58 AND 67 THEN '58-67' ELSE '68+' END AS age_band, CAST(CASE WHEN age BETWEEN 18 AND 27 THEN 1 WHEN age BETWEEN 28 AND 37 THEN 2
              WHEN age BETWEEN 38 AND 47 THEN 3 WHEN age BETWEEN 48 AND 57 THEN 4
              WHEN age BETWEEN 58 AND 67 THEN 5 ELSE 6 END AS INTEGER) AS band_order FROM shopper
