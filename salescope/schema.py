"""Schemas of the staging rows and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging columns in file order, with their Spark types.
STAGED_FIELDS = (
    ("customer_id", T.LongType()),
    ("age", T.ShortType()),
    ("gender", T.ShortType()),
    ("total_spend", T.DecimalType(12, 2)),
    ("purchase_count", T.ShortType()),
    ("purchase_date", T.DateType()),
    ("amount", T.DecimalType(12, 3)),
    ("payment_id", T.ShortType()),
    ("session_seconds", T.ShortType()),
    ("channel_id", T.ShortType()),
    ("newsletter", T.ShortType()),
    ("voucher", T.ShortType()),
)
STAGED_COLUMNS = tuple(name for name, _ in STAGED_FIELDS)
STAGED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGED_FIELDS])
STAGED_TYPES = {n: t for n, t in STAGED_FIELDS}

CUSTOMER_COLUMNS = ("customer_id", "age", "gender", "total_spend", "purchase_count",
                    "newsletter", "voucher")
PURCHASE_COLUMNS = ("purchase_id", "customer_id", "purchase_date", "amount", "payment_id",
                    "channel_id", "session_seconds")

PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("purchase_date", T.DateType(), True),
    T.StructField("amount", T.DecimalType(12, 3), True),
    T.StructField("payment_id", T.ShortType(), True),
    T.StructField("channel_id", T.ShortType(), True),
    T.StructField("session_seconds", T.ShortType(), True),
])

# Coded columns, in report order.
CODED_COLUMNS = ("gender", "payment_id", "channel_id", "newsletter", "voucher")
# Numeric measures profiled on staging rows, in report order.
NUMERIC_COLUMNS = ("age", "total_spend", "purchase_count", "amount", "session_seconds")
# Extract header names, in their usual order, and the column each one binds to.
EXTRACT_HEADER = (
    ("Id_cliente", "customer_id"),
    ("Edad", "age"),
    ("Genero", "gender"),
    ("Venta_total", "total_spend"),
    ("N_Compras", "purchase_count"),
    ("FechaCompra", "purchase_date"),
    ("MontoCompra", "amount"),
    ("MetodoPago", "payment_id"),
    ("Tiempo", "session_seconds"),
    ("Navegador", "channel_id"),
    ("Boletin", "newsletter"),
    ("Vale", "voucher"),
)
