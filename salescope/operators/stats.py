"""Tests of association and linear fits as DataFrame aggregates.

The heavy part of every test is one distributed ``groupBy`` that reduces the input to a
few cells or a few moments; margins, statistics and p-values are expressions over that
small result, evaluated on the executors.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.pvalues import chi2_upper_tail, pearson_two_sided_p


def dense_counts(counts: DataFrame, row: str, col: str, n: str = "n") -> DataFrame:
    """Contingency cells for every present row level x present column level.

    ``counts`` holds ``(row, col, n)`` for the observed pairs.  Each row level is given a zero
    for every column level, and the observed counts are added.  Levels stay data throughout,
    so any text can be one.
    """
    levels = counts.select(F.collect_set(col)).scalar()
    zeros = counts.select(row).distinct().select(row, F.explode(levels).alias(col), F.lit(0).cast("long").alias(n))
    observed = counts.select(row, col, F.col(n).cast("long").alias(n))
    return zeros.unionByName(observed).groupBy(row, col).agg(F.sum(n).alias(n))


def chi_square(cells: DataFrame, row: str, col: str, n: str = "n") -> DataFrame:
    """Chi-square test of independence with Cramér's V from the observed cells.

    ``cells`` holds ``(row, col, n)``; pairs never observed may be absent, their
    contribution is derived from the margins, so no dense table is needed.  One row:
    ``n, r, c, dof, chi2, p, cramers_v, significant``, with ``r`` and ``c`` the numbers of
    row and column levels present.

    * In general ``chi2 = sum over observed cells of (O - E)^2 / E`` plus the expected mass
      of the unobserved cells, ``(N^2 - sum over observed cells of R * C) / N``, whose
      numerator is computed exactly in integers.
    * With one degree of freedom (a 2 x 2 table) every term is Yates-corrected,
      ``max(|O - E| - 0.5, 0)^2 / E``.  All four cells share ``|O - E| = |ad - bc| / N``,
      so the statistic is ``max(D - 0.5, 0)^2 * N * (1/R1 + 1/R2) * (1/C1 + 1/C2)``.

    ``chi2`` and ``cramers_v`` are rounded half away from zero to 4 decimals and ``p`` to
    6; ``significant`` compares the unrounded ``p`` with 0.05.  ``cramers_v`` is null when
    either dimension has a single level.
    """
    # The cells table holds at most r x c rows (a few per level pair), so it is gathered
    # into one partition, where every window below runs without another shuffle.
    everything = Window.partitionBy()
    seen = cells.where(F.col(n) > 0).coalesce(1)
    framed = (seen
              .withColumn("_row_total", F.sum(n).over(Window.partitionBy(row)))
              .withColumn("_col_total", F.sum(n).over(Window.partitionBy(col)))
              .withColumn("_total", F.sum(n).over(everything))
              .withColumn("_row1", F.min(row).over(everything))
              .withColumn("_col1", F.min(col).over(everything))
              .withColumn("_row_levels", F.size(F.collect_set(row).over(everything)))
              .withColumn("_col_levels", F.size(F.collect_set(col).over(everything))))
    o = F.col(n).cast("double")
    e = F.col("_row_total").cast("double") * F.col("_col_total").cast("double") / F.col("_total").cast("double")
    first = (F.col(row) == F.col("_row1")) & (F.col(col) == F.col("_col1"))
    summary = framed.agg(
        F.max("_total").alias("n"),
        F.max("_row_levels").cast("int").alias("r"),
        F.max("_col_levels").cast("int").alias("c"),
        F.sum(F.pow(o - e, 2) / e).alias("_observed"),
        F.sum(F.col("_row_total").cast("decimal(38,0)") * F.col("_col_total").cast("decimal(38,0)")).alias("_rc"),
        F.sum(F.when(first, o).otherwise(0.0)).alias("_o11"),
        F.max(F.when(F.col(row) == F.col("_row1"), F.col("_row_total"))).cast("double").alias("_r1"),
        F.max(F.when(F.col(col) == F.col("_col1"), F.col("_col_total"))).cast("double").alias("_c1"),
    ).withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    big_n = F.col("n").cast("double")
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    missing = (F.col("n").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)") - F.col("_rc")).cast("double") / big_n
    plain = F.col("_observed") + missing
    r2, c2 = big_n - F.col("_r1"), big_n - F.col("_c1")
    d = F.abs(F.col("_o11") - F.col("_r1") * F.col("_c1") / big_n)
    yates = (F.pow(F.greatest(d - 0.5, F.lit(0.0)), 2) * big_n
             * (1 / F.col("_r1") + 1 / r2) * (1 / F.col("_c1") + 1 / c2))
    chi2 = F.when(F.col("n") == 0, F.lit(None)).when(dof == 1, yates).otherwise(plain)
    with_stat = summary.select("n", "r", "c", dof.alias("dof"), chi2.alias("_chi2"))
    p = chi2_upper_tail(F.col("_chi2"), F.col("dof"))
    k = F.least(F.col("r"), F.col("c")) - 1
    v = F.when(k <= 0, F.lit(None)).otherwise(F.sqrt(F.try_divide(F.col("_chi2"), F.col("n") * k)))
    return with_stat.select(
        "n", "r", "c", "dof",
        F.round("_chi2", 4).alias("chi2"),
        F.round(p, 6).alias("p"),
        F.round(v, 4).alias("cramers_v"),
        (p < 0.05).alias("significant"),
    )


def _moments(df: DataFrame, x: Column, y: Column) -> DataFrame:
    pairs = df.select(x.cast("double").alias("x"), y.cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cov"),
        F.var_samp("x").alias("var_x"),
        F.var_samp("y").alias("var_y"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )


def _r(cov: Column, var_x: Column, var_y: Column) -> Column:
    # try_divide gives null instead of failing when either variable is constant.
    r = F.try_divide(cov, F.sqrt(var_x) * F.sqrt(var_y))
    return F.when((var_x <= 0) | (var_y <= 0), F.lit(None)).otherwise(
        F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson(df: DataFrame, x, y) -> DataFrame:
    """Pearson correlation over complete pairs: one row ``r, p, significant, n``.

    ``r`` is rounded half away from zero to 4 decimals and ``p`` (two-sided) to 6;
    ``significant`` uses the unrounded ``p``.  All three are null when fewer than two pairs
    exist or a variable is constant; ``p`` is 1 with exactly two pairs.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    m = _moments(df, x, y)
    r = _r(F.col("cov"), F.col("var_x"), F.col("var_y"))
    p = pearson_two_sided_p(r, F.col("n"))
    return m.select(F.round(r, 4).alias("r"), F.round(p, 6).alias("p"),
                    (p < 0.05).alias("significant"), F.col("n").cast("long").alias("n"))


def linear_trend(df: DataFrame, x, y) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete pairs, unrounded.

    One row: ``n, r, slope, intercept, min_x, max_x, fit_at_min, fit_at_max``.  The line
    is null when fewer than two pairs exist or ``x`` is constant; ``r`` is also null when
    ``y`` is constant.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    m = _moments(df, x, y)
    slope = F.when(F.col("var_x") > 0, F.try_divide(F.col("cov"), F.col("var_x")))
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    return m.select(
        F.col("n").cast("long").alias("n"),
        _r(F.col("cov"), F.col("var_x"), F.col("var_y")).alias("r"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.col("min_x"),
        F.col("max_x"),
        (intercept + slope * F.col("min_x")).alias("fit_at_min"),
        (intercept + slope * F.col("max_x")).alias("fit_at_max"),
    )
