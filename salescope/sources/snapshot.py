"""Versioned snapshots of a set of tables, published only when complete.

A snapshot is a new folder ``<root>/snapshots/<id>/<table>`` written once and never
overwritten.  After all its tables are written (and any checks passed) the snapshot is
published by appending one record with the next version number to ``<root>/_published``;
readers take the highest version.  A run that stops or fails before publishing leaves the
previously published snapshot current, and nothing already written is ever deleted or
rewritten.  One job at a time publishes under a root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("version", T.LongType()),
])
#: The latest record of the log comes last.
_ORDER = ("version", "published_at", "snapshot")


def new_snapshot(root: str, name: str | None = None) -> str:
    """Path of a new, unused snapshot folder under ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/snapshots/{name or stamp + '-' + uuid.uuid4().hex[:8]}"


def batch_snapshot(root: str, batch_id: int) -> str:
    """Path of a new attempt folder for stream batch ``batch_id`` under ``root``."""
    return f"{root.rstrip('/')}/snapshots/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, snapshot: str, table: str, partition_by=(), fmt: str = "parquet") -> str:
    """Write ``df`` as ``table`` of ``snapshot``; fails if that table already exists."""
    path = f"{snapshot}/{table}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of what was published under ``root``, or None if nothing was."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(f"{root.rstrip('/')}/_published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(spark: SparkSession, root: str, snapshot: str, batch_id: int | None = None) -> None:
    """Make ``snapshot`` the current one (or the current output of stream batch
    ``batch_id``)."""
    log = _log(spark, root)
    version = ((log.agg(F.max("version")).first()[0] or 0) if log else 0) + 1
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(snapshot.rsplit("/", 1)[-1], snapshot, now, batch_id, version)], _LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_published")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the latest published snapshot under ``root``, or None."""
    log = _log(spark, root)
    return log.agg(F.max_by("path", F.struct(*_ORDER))).first()[0] if log else None


def published_batches(spark: SparkSession, root: str) -> list[str]:
    """Paths of the published output of every stream batch, the latest attempt of each.

    A batch replayed after a restart publishes again; only its latest attempt counts, so
    no batch is counted twice.
    """
    log = _log(spark, root)
    if log is None:
        return []
    latest = (log.where(F.col("batch_id").isNotNull())
              .groupBy("batch_id")
              .agg(F.max_by("path", F.struct(*_ORDER)).alias("path")))
    return sorted(r[0] for r in latest.select("path").collect())
