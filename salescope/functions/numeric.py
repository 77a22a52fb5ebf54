"""Exact arithmetic helpers.

Reports round money, means and percentages once, half away from zero, from the exact
value.  Spark's ``avg`` on decimals first rounds to the input scale + 4, and division of
decimals reduces scale when precision runs out, so a true mean of 1.00499975 could be
reported as 1.01.  The helpers here do the final rounding in exact integer arithmetic:
for integers ``a >= 0`` and ``b > 0``, ``a / b`` rounded half up to ``d`` decimals is
``((a * 2 * 10**d + b) div (2 * b)) / 10**d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integral division (SQL ``div``) of exact non-negative numbers."""
    return F.call_function("div", a.cast(_INT), b.cast(_INT))


def rounded_ratio(num, den, digits: int = 2, scale: int = 0, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` decimals, as double.

    ``num`` and ``den`` are exact numbers (integers or decimals) of at most ``scale``
    decimals; both are lifted by ``10**scale`` to integers first.  The result is null when
    ``den`` is zero or either input is null.
    """
    lift = F.lit(10 ** scale)
    a = (_c(num) * lift).cast(_INT) * F.lit(factor)
    b = (_c(den) * lift).cast(_INT)
    unit = 10 ** digits
    magnitude = _div(F.abs(a) * F.lit(2 * unit) + F.abs(b), F.abs(b) * F.lit(2))
    signed = F.when(b == 0, F.lit(None)).otherwise(magnitude * F.signum(a) * F.signum(b))
    return signed.cast("double") / F.lit(float(unit))


def pct(part, whole, digits: int = 2) -> Column:
    """Percentage ``100 * part / whole`` of two counts, rounded half up."""
    return rounded_ratio(part, whole, digits=digits, factor=100)


def exact_mean(total, count, digits: int = 2, scale: int = 0) -> Column:
    """Exact mean ``total / count`` rounded half away from zero; null for no values."""
    return rounded_ratio(total, count, digits=digits, scale=scale)


def round_half_up(value, digits: int = 2) -> Column:
    """Round an exact decimal or integer half away from zero and return a double.

    Spark's ``round`` on decimals is exact HALF_UP; doubles are rounded from their
    shortest decimal representation.
    """
    return F.round(_c(value), digits).cast("double")


def decimal_sum(c, precision: int = 38, scale: int = 3) -> Column:
    """Exact sum of a decimal column, widened so that no total can overflow."""
    return F.sum(_c(c).cast(f"decimal({precision},{scale})"))
