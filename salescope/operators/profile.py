"""Generic profiling operators: missing values, repetition, numeric summaries, outliers,
code frequencies and decimal scales.

Each operator makes one pass of simple aggregates over the wide table (Spark evaluates
them together, with map-side partial aggregation) and reshapes the single result row
into one row per column.  Order statistics go through :mod:`salescope.operators.quantiles`
so that no task ever holds all values of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.numeric import exact_mean, pct, round_half_up
from salescope.operators.quantiles import counts_info, quantile_columns, to_long, value_counts
from salescope.session import run_dir


def _rows_of(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def missing_values(df: DataFrame, columns=None) -> DataFrame:
    """``(column_name, missing, pct)`` for each column: null rows and their share."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    out = agg.select("_rows", _rows_of([
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(cols)]))
    return out.select("column_name", "missing", pct(F.col("missing"), F.col("_rows")).alias("pct"))


def duplicate_summary(df: DataFrame, key: str, columns=None) -> DataFrame:
    """Surplus whole-row copies, surplus key copies (null as one value), distinct keys.

    Whole rows compare with nulls equal to nulls (a struct of the columns is never null).
    """
    cols = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.max(F.col(key).isNull().cast("int")).alias("null_key"),
    )
    return agg.select(
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("rows") - F.col("distinct_keys") - F.coalesce(F.col("null_key"), F.lit(0))).alias("duplicate_keys"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
    )


def dataset_overview(df: DataFrame, date_col: str) -> DataFrame:
    """One row: ``rows``, ``columns``, ``first_date``, ``last_date``."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def _spec(df: DataFrame, columns, name: str = "column_name") -> DataFrame:
    """A tiny literal table of column names with their report order."""
    schema = T.StructType([T.StructField(name, T.StringType()), T.StructField("_order", T.IntegerType())])
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], schema)


def _counts(df: DataFrame, cols) -> DataFrame:
    """Value counts of ``cols`` (at most one row per distinct value), read by several
    small jobs.

    A large input (at least as many splits as the cluster has cores) has its counts
    written once as a table in the shared work folder, which costs far less than scanning
    the input again for every job.  A small input is simply recomputed: there the fixed
    cost of a write is the larger one.
    """
    spark = df.sparkSession
    counts = value_counts(to_long(df, cols, key="column_name"), key="column_name")
    if df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return counts
    path = f"{run_dir(spark, 'value_counts')}/counts"
    counts.write.parquet(path)
    return spark.read.parquet(path)


_INFO_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("_order", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.DecimalType(38, 3)),
    T.StructField("min", T.DecimalType(18, 3)), T.StructField("max", T.DecimalType(18, 3)),
    T.StructField("mode", T.DecimalType(18, 3)), T.StructField("_mean", T.DoubleType()),
])


def numeric_summary(df: DataFrame, columns, buckets: int = 64) -> DataFrame:
    """Unrounded summary per column, nulls ignored.

    Columns: ``column_name, _order, n, total, min, max, mode, median, std`` where
    ``total`` is the exact sum (decimal) so that callers can round the mean exactly.  Every
    figure is computed from the value counts: one small job for the simple figures, one
    for the median and the deviation (centred on the exact mean, so it stays accurate).
    """
    cols = list(columns)
    counts = _counts(df, cols)
    info = counts_info(counts, key="column_name", buckets=buckets)
    by_name = {r["column_name"]: r for r in info}
    rows = []
    for i, c in enumerate(cols):
        r = by_name.get(c)
        if r is None:
            rows.append((c, i, 0, None, None, None, None, None))
        else:
            mean = float(r["total"]) / r["n"] if r["n"] else None
            rows.append((c, i, r["n"], r["total"], r["min"], r["max"], r["mode"], mean))
    simple = df.sparkSession.createDataFrame(rows, _INFO_SCHEMA)
    med = quantile_columns(counts, {"median": 0.5}, key="column_name", buckets=buckets, info=info)
    means = F.create_map(*[x for r in rows if r[7] is not None for x in (F.lit(r[0]), F.lit(r[7]))]) \
        if any(r[7] is not None for r in rows) else None
    if means is None:
        dev = counts.select("column_name", F.lit(None).cast("double").alias("std")).limit(0)
    else:
        centred = F.col("value").cast("double") - F.element_at(means, F.col("column_name"))
        dev = counts.groupBy("column_name").agg(
            F.sqrt(F.try_divide(F.sum(F.col("cnt") * centred * centred), F.sum("cnt") - 1)).alias("std"))
    return (simple.join(F.broadcast(med), "column_name", "left")
            .join(F.broadcast(dev), "column_name", "left").drop("_mean"))


def describe_numeric(df: DataFrame, columns, buckets: int = 64) -> DataFrame:
    """``column_name, n, mean, median, mode, std, min, max``, all rounded to 2 decimals."""
    s = numeric_summary(df, columns, buckets)
    return s.orderBy("_order").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        exact_mean("total", "n", scale=3).alias("mean"),
        round_half_up("median", 2).alias("median"),
        round_half_up("mode", 2).alias("mode"),
        F.round("std", 2).alias("std"),
        round_half_up("min", 2).alias("min"),
        round_half_up("max", 2).alias("max"),
    )


def iqr_outliers(df: DataFrame, columns, buckets: int = 64) -> DataFrame:
    """Quartiles, 1.5 x IQR fences and the count of values strictly outside them.

    ``pct`` is relative to all rows, nulls included.  Nothing is removed.
    """
    cols = list(columns)
    counts = _counts(df, cols)
    quart = quantile_columns(counts, {"q1": 0.25, "q3": 0.75}, key="column_name", buckets=buckets)
    fences = quart.select(
        "column_name", "q1", "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("upper"))
    # fences holds one row per profiled column.
    outside = (counts.join(F.broadcast(fences), "column_name")
               .groupBy("column_name")
               .agg(F.sum(F.when((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")),
                                 F.col("cnt")).otherwise(0)).alias("outliers")))
    total = df.select(F.count(F.lit(1))).scalar()
    out = (_spec(df, cols).join(F.broadcast(fences), "column_name", "left")
           .join(F.broadcast(outside), "column_name", "left"))
    outliers = F.coalesce(F.col("outliers"), F.lit(0)).cast("long")
    return out.orderBy("_order").select(
        "column_name",
        round_half_up("q1", 2).alias("q1"), round_half_up("q3", 2).alias("q3"),
        round_half_up("lower", 2).alias("lower"), round_half_up("upper", 2).alias("upper"),
        outliers.alias("outliers"),
        pct(outliers, total).alias("pct"),
    )


def code_frequencies(df: DataFrame, columns, labels: DataFrame | None = None) -> DataFrame:
    """``column_name, code, label, rows, pct`` per observed non-null code of each column.

    ``labels`` holds ``(column_name, code, label)``; codes without a label get null.
    """
    cols = list(columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("smallint").alias("code")) for c in cols
    ])).alias("kv")).select("kv.*")
    per = long.where(F.col("code").isNotNull()).groupBy("column_name", "code").agg(
        F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    out = per
    if labels is not None:
        out = out.join(F.broadcast(labels.select("column_name", "code", "label")),
                       ["column_name", "code"], "left")
    else:
        out = out.withColumn("label", F.lit(None).cast("string"))
    return out.select("column_name", "code", "label", "rows", pct(F.col("rows"), total).alias("pct"))


def decimal_scale_profile(df: DataFrame, columns) -> DataFrame:
    """``column_name, decimals, rows``: values by the number of decimals they really use."""
    long = to_long(df, columns, key="column_name", value="value", value_type="string")
    decimals = F.length(F.regexp_extract("value", r"\.([0-9]*[1-9])0*\z", 1))
    return (long.groupBy("column_name", decimals.alias("decimals"))
            .agg(F.count(F.lit(1)).alias("rows")))


def rule_counts(df: DataFrame, rules: list[tuple[str, Column]], name: str = "rule",
                count_name: str = "rows") -> DataFrame:
    """``(name, count_name, _rows)``: rows for which each rule's condition holds.

    A condition that evaluates to null does not count.  All rules are counted in one
    pass; ``_rows`` is the number of input rows.
    """
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    return agg.select("_rows", _rows_of([
        F.struct(F.lit(n).alias(name), F.col(f"_r{i}").alias(count_name)) for i, (n, _) in enumerate(rules)
    ])).select(name, count_name, "_rows")
