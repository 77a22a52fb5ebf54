SELECT 'gender' AS dimension, CAST(c AS SMALLINT) AS code, l AS label, CAST(NULL AS BOOLEAN) AS flag
FROM (VALUES (0, 'Masculino'), (1, 'Femenino')) t(c, l)
UNION ALL SELECT d, CAST(c AS SMALLINT), l, NULL FROM (VALUES ('newsletter', 0, 'No'), ('newsletter', 1, 'Si'), ('voucher', 0, 'No'), ('voucher', 1, 'Si')) t(d, c, l)
UNION ALL SELECT 'month', CAST(i AS SMALLINT), (['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'])[i], NULL FROM range(1, 13) t(i)
UNION ALL SELECT 'payment', payment_id, payment_name, is_cash FROM payment_method
UNION ALL SELECT 'channel', channel_id, channel_name, is_online FROM sales_channel
