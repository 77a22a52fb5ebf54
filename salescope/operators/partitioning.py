"""Spreading CPU-heavy row work over the cluster.

Parsing extract text is CPU-bound per row.  A large input is read in many splits and
already keeps every core busy; a small one (a single file or row group) would be parsed
by one task.  :func:`spread` redistributes rows round-robin only in that second case, so
big inputs pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin to the cluster's parallelism when it has fewer
    partitions than that; otherwise ``df`` unchanged."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
