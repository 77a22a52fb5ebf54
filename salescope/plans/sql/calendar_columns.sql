SELECT purchase_id, CAST(month(purchase_date) AS SMALLINT) AS month,
       (['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'])[month(purchase_date)] AS month_name,
       strftime(purchase_date, '%Y-%m') AS year_month
FROM shop_purchase
