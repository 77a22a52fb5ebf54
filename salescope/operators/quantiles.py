"""Exact order statistics (quantiles with linear interpolation, modes) at scale.

Spark's ``percentile`` and ``mode`` hold every distinct value of a group in one
aggregation buffer; for money columns of a very large table that is one task holding
millions of values.  Here the work is spread out instead:

1. values are reduced map-side to ``(key, value, cnt)`` -- one row per distinct value;
2. one small job fetches each key's value count, distinct count and approximate bucket
   boundaries (a bounded result: ``buckets`` values per key), from which the wanted ranks
   are computed exactly on the driver;
3. the range in which a wanted rank lies is cut at approximate boundaries, the values in
   each part are counted exactly, and the part that holds the rank is cut again, until few
   distinct values are left in it;
4. only those values are put in order, and the rows holding a wanted rank are kept, a handful per key.

The quantile of probability ``q`` over ``n`` values is taken at zero-based rank
``h = (n - 1) * q``: ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``, the
same linear interpolation pandas, NumPy and Spark's ``percentile`` use.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(18,3)"
#: Most distinct values that one task puts in order.
SMALL_RANGE = 100_000


def to_long(df: DataFrame, columns, key: str = "variable", value: str = "value",
            value_type: str = VALUE_TYPE) -> DataFrame:
    """Unpivot ``columns`` into ``(key, value)`` rows, dropping null values."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(key), F.col(c).cast(value_type).alias(value)) for c in columns
    ])).alias("kv")).select("kv.*")
    return stacked.where(F.col(value).isNotNull())


def value_counts(long_df: DataFrame, key: str = "variable", value: str = "value") -> DataFrame:
    """``(key, value, cnt)``: occurrences of each distinct non-null value per key."""
    return (long_df.where(F.col(value).isNotNull())
            .groupBy(key, value).agg(F.count(F.lit(1)).alias("cnt")))


def modes(counts: DataFrame, key: str = "variable", value: str = "value") -> DataFrame:
    """``(key, mode)``: the most frequent value, the smallest one on ties."""
    return counts.groupBy(key).agg(
        F.min_by(F.col(value), F.struct(-F.col("cnt"), F.col(value))).alias("mode"))


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Number of bucket boundaries strictly below ``value`` (0 .. len(bounds))."""
    return F.size(F.filter(bounds, lambda b: b < value))


def _targets(n: int, probs) -> list[tuple[float, int, int, Decimal]]:
    """``(prob, lo, hi, frac)`` with ``h = (n - 1) * prob`` computed exactly."""
    out = []
    for p in probs:
        h = Decimal(n - 1) * Decimal(str(p))
        lo = int(h.to_integral_value(rounding="ROUND_FLOOR"))
        hi = int(h.to_integral_value(rounding="ROUND_CEILING"))
        out.append((p, lo, hi, h - lo))
    return out


def counts_info(counts: DataFrame, key: str = "variable", value: str = "value",
                buckets: int = 64) -> list:
    """One small job over value counts: per key the number of values ``n``, their exact
    ``total``, ``min``, ``max``, the ``mode`` (smallest of the most frequent), the number
    of ``distinct`` values and approximate bucket ``bounds``.  Rows are collected: there is
    one per key."""
    cuts = [i / buckets for i in range(1, buckets)]
    return counts.groupBy(key).agg(
        F.sum("cnt").alias("n"),
        F.sum(F.col(value) * F.col("cnt")).cast("decimal(38,3)").alias("total"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.min_by(F.col(value), F.struct(-F.col("cnt"), F.col(value))).alias("mode"),
        F.count(F.lit(1)).alias("distinct"),
        F.percentile_approx(value, cuts, 10 * buckets).alias("bounds")).collect()


def _bounds_of(counts: DataFrame, value: str, inside: Column, buckets: int) -> list:
    """Approximate boundaries that cut the distinct values of a range into parts of about equal size."""
    cuts = [i / buckets for i in range(1, buckets)]
    return counts.where(inside).agg(F.percentile_approx(value, cuts, 10 * buckets)).first()[0] or []


def narrowed(counts: DataFrame, info, ranks: dict, key: str = "variable", value: str = "value",
             buckets: int = 64, small: int = SMALL_RANGE) -> list[tuple]:
    """``(key, low, high, before)`` value ranges that hold the wanted zero-based ``ranks`` of each key.

    ``before`` counts the values below the range.  A range has at most ``small`` distinct values,
    whatever the size of the data: it is cut until it has.
    """
    done: list[tuple] = []
    waiting = [(r, r["min"], r["max"], 0, r["distinct"], r["bounds"], ranks[r[key]]) for r in info if ranks.get(r[key])]
    while waiting:
        row, low, high, before, distinct, bounds, wanted = waiting.pop()
        if distinct <= small:
            done.append((row[key], low, high, before))
            continue
        inside = (F.col(key) == F.lit(row[key])) & F.col(value).between(F.lit(low), F.lit(high))
        bounds = bounds if bounds is not None else _bounds_of(counts, value, inside, buckets)
        edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast(f"array<{counts.schema[value].dataType.simpleString()}>")
        parts = counts.where(inside).groupBy(_bucket_of(F.col(value), edges).alias("bucket")).agg(
            F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("distinct"), F.min(value).alias("low"),
            F.max(value).alias("high")).orderBy("bucket").collect()
        if len(parts) == 1:  # one value, or no boundary inside
            done.append((row[key], low, high, before))
            continue
        for part in parts:
            own = [r for r in wanted if before <= r < before + part["n"]]
            if own:
                waiting.append((row, part["low"], part["high"], before, part["distinct"], None, own))
            before += part["n"]
    return done


def _ranked(counts: DataFrame, cells: list[tuple], key: str, value: str) -> DataFrame:
    """The values in the ranges ``cells`` with the zero-based ranks that they take, from ``start_rank`` to before ``end_rank``."""
    cell, first = F.lit(None).cast("int"), F.lit(None).cast("long")
    for number, (name, low, high, before) in enumerate(cells):
        inside = (F.col(key) == F.lit(name)) & F.col(value).between(F.lit(low), F.lit(high))
        cell, first = F.when(inside, F.lit(number)).otherwise(cell), F.when(inside, F.lit(before)).otherwise(first)
    inside = counts.withColumns({"cell": cell, "first_rank": first}).where(F.col("cell").isNotNull())
    end = F.col("first_rank") + F.sum("cnt").over(Window.partitionBy("cell").orderBy(value))
    return inside.withColumn("end_rank", end).withColumn("start_rank", F.col("end_rank") - F.col("cnt"))


def values_at_ranks(counts: DataFrame, ranks_of, key: str = "variable", value: str = "value", buckets: int = 64) -> dict:
    """For each key, its values at the zero-based ranks that ``ranks_of(n)`` names for ``n`` values, in that order."""
    info = counts_info(counts, key, value, buckets)
    ranks = {r[key]: ranks_of(r["n"]) for r in info}
    if not info:
        return {}
    ranked = _ranked(counts, narrowed(counts, info, ranks, key, value, buckets), key, value)
    wanted = F.create_map(*[x for k, rs in ranks.items() for x in (F.lit(k), F.array(*[F.lit(r).cast("long") for r in rs]))])
    hits = ranked.select(key, value, F.explode(F.filter(
        F.element_at(wanted, F.col(key)), lambda r: (r >= F.col("start_rank")) & (r < F.col("end_rank")))).alias("rank"))
    found = {(r[key], r["rank"]): r[value] for r in hits.collect()}
    return {k: [found[k, r] for r in rs] for k, rs in ranks.items()}


def exact_quantiles(counts: DataFrame, probabilities, key: str = "variable",
                    value: str = "value", buckets: int = 64, info: list | None = None,
                    small: int = SMALL_RANGE) -> DataFrame:
    """``(key, prob, quantile)`` for every key of ``counts`` and each probability.

    ``counts`` is the output of :func:`value_counts`; ``info`` is its :func:`counts_info`,
    fetched here when not given.  ``quantile`` is exact (decimal).
    """
    probs = [float(p) for p in probabilities]
    if info is None:
        info = counts_info(counts, key, value, buckets)
    out_schema = f"{key} {counts.schema[key].dataType.simpleString()}, prob double, quantile decimal(38,9)"
    if not info:
        return counts.sparkSession.createDataFrame([], out_schema)
    targets = {r[key]: _targets(r["n"], probs) for r in info}
    ranks = {k: sorted({r for t in ts for r in (t[1], t[2])}) for k, ts in targets.items()}
    wanted = F.create_map(*[x for k, rs in ranks.items() for x in (F.lit(k), F.array(*[F.lit(r) for r in rs]))])
    ranked = _ranked(counts, narrowed(counts, info, ranks, key, value, buckets, small), key, value)
    hits = (ranked
            .select(key, value, F.explode(F.filter(F.element_at(wanted, F.col(key)),
                                                   lambda r: (r >= F.col("start_rank")) & (r < F.col("end_rank"))))
                    .alias("rank"))
            .groupBy(key).agg(F.map_from_entries(F.collect_set(F.struct("rank", value))).alias("at")))
    rows = []
    for k, ts in targets.items():
        for p, lo, hi, frac in ts:
            v_lo = F.element_at("at", F.lit(lo))
            v_hi = F.element_at("at", F.lit(hi))
            q = v_lo + F.lit(frac).cast("decimal(20,9)") * (v_hi - v_lo)
            rows.append(F.when(F.col(key) == F.lit(k),
                               F.struct(F.lit(p).alias("prob"), q.cast("decimal(38,9)").alias("quantile"))))
    per_key = hits.select(key, F.filter(F.array(*rows), lambda x: x.isNotNull()).alias("qs"))
    return per_key.select(key, F.inline("qs"))


def quantile_columns(counts: DataFrame, named_probs: dict[str, float], key: str = "variable",
                     value: str = "value", buckets: int = 64, info: list | None = None) -> DataFrame:
    """One row per key with one column per named probability."""
    q = exact_quantiles(counts, list(named_probs.values()), key, value, buckets, info=info)
    aggs = [F.max(F.when(F.col("prob") == F.lit(p), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    return q.groupBy(key).agg(*aggs)
