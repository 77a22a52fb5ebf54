"""Code lists and display labels of the sales data, as Column expressions.

Labels are part of the data contract that reports and charts rely on, so they are kept
exactly as published: Spanish, no accents, fixed case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, independent of the JVM locale.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Gender codes and labels: 1 is female, every other value (null included) is male.
GENDER_LABELS = {0: "Masculino", 1: "Femenino"}
# Yes/no flags (newsletter, voucher): 1 is yes, every other value (null included) is no.
FLAG_LABELS = {0: "No", 1: "Si"}

# Labels of the payment and channel codes that deliveries carry.
PAYMENT_LABELS = {0: "Efectivo", 1: "Tarjeta de Credito", 2: "Tarjeta de Debito"}
CHANNEL_LABELS = {0: "Tienda Fisica", 1: "Navegador 1", 2: "Navegador 2", 3: "Navegador 3", 4: "Navegador 4"}

# Inclusive ten-year age bands with their sort ordinal; any other age, null included,
# falls into the open band.
AGE_BANDS = ((18, 27, "18-27", 1), (28, 37, "28-37", 2), (38, 47, "38-47", 3),
             (48, 57, "48-57", 4), (58, 67, "58-67", 5))
OPEN_AGE_BAND = ("68+", 6)

# Allowed codes of the coded columns.
ALLOWED_CODES = {
    "gender": (0, 1),
    "payment_id": (0, 1, 2),
    "channel_id": (0, 1, 2, 3, 4),
    "newsletter": (0, 1),
    "voucher": (0, 1),
}

# Labels of the coded staging columns.
CODE_LABELS = {
    "gender": GENDER_LABELS,
    "payment_id": PAYMENT_LABELS,
    "channel_id": CHANNEL_LABELS,
    "newsletter": FLAG_LABELS,
    "voucher": FLAG_LABELS,
}

# Groups of the cash-against-card comparison.
CASH_GROUP = "Efectivo (contra entrega)"
CARD_GROUP = "Tarjeta (credito o debito)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_name(c="gender") -> Column:
    return F.when(_col(c) == 1, F.lit(GENDER_LABELS[1])).otherwise(F.lit(GENDER_LABELS[0]))


def flag_name(c) -> Column:
    return F.when(_col(c) == 1, F.lit(FLAG_LABELS[1])).otherwise(F.lit(FLAG_LABELS[0]))


def month_number(date_col="purchase_date") -> Column:
    return F.month(_col(date_col)).cast("smallint")


def month_name(month_col) -> Column:
    """Name of a month number 1-12; null for null."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.try_element_at(names, _col(month_col).cast("int"))


def year_month(date_col="purchase_date") -> Column:
    return F.date_format(_col(date_col), "yyyy-MM")


def age_band(age_col="age") -> Column:
    expr = None
    for low, high, label, _ in AGE_BANDS:
        cond = _col(age_col).between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OPEN_AGE_BAND[0]))


def age_band_order(age_col="age") -> Column:
    expr = None
    for low, high, _, order in AGE_BANDS:
        cond = _col(age_col).between(low, high)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.otherwise(F.lit(OPEN_AGE_BAND[1])).cast("int")
