"""Significance of test statistics, evaluated on the JVM.

Spark SQL has no distribution functions, but it ships Apache Commons Math, whose
regularised gamma and beta functions give the tail probabilities directly:

* chi-square with ``k`` degrees of freedom: ``P(X > x) = Q(k / 2, x / 2)``;
* Pearson's ``r`` over ``n`` pairs, two-sided, via Student's t with ``n - 2`` degrees:
  ``p = I(1 - r^2; (n - 2) / 2, 1 / 2)``.

Both are applied only to the final one-row results, never to row-scale data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """``P(X > chi2)`` for a chi-square variable with ``dof`` degrees; 1 when dof is 0."""
    q = _reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof / F.lit(2.0),
                 chi2 / F.lit(2.0))
    return (F.when(chi2.isNull() | dof.isNull(), F.lit(None))
            .when(dof == 0, F.lit(1.0))
            .when(chi2 <= 0, F.lit(1.0))
            .otherwise(F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))))


def pearson_two_sided_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson correlation ``r`` over ``n`` pairs.

    Null when ``r`` is null or ``n < 2``; 1 when ``n == 2`` (no degrees of freedom left).
    """
    x = F.least(F.greatest(F.lit(1.0) - r * r, F.lit(0.0)), F.lit(1.0))
    ib = _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x,
                  (n - F.lit(2)) / F.lit(2.0), F.lit(0.5))
    return (F.when(r.isNull() | (n < 2), F.lit(None))
            .when(n == 2, F.lit(1.0))
            .when(x <= 0, F.lit(0.0))
            .otherwise(F.least(F.greatest(ib, F.lit(0.0)), F.lit(1.0))))
