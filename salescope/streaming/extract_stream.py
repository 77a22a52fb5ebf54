"""Continuous ingestion of extract lines into staging and quarantine.

Lines arrive in ``line_id`` order and a file's header line always arrives before its
data lines, possibly in an earlier micro-batch.  Each micro-batch:

1. adds the header lines it carries to the ``headers`` table (one small row per file)
   and publishes the whole table, so every batch reads just one small folder;
2. binds its data lines by name to the headers of every file seen so far -- broadcast
   after a size check, so the lines are not shuffled -- and types them with the same
   rules as the batch preparation job;
3. writes valid rows to ``staging`` and rejected lines, with their reasons and original
   text, to ``quarantine``, in a new attempt folder per batch, and publishes the attempt
   under its batch id.

Offsets and progress live in the stream checkpoint.  A batch that is replayed after a
stop is written again into a new attempt and published again; readers take only the
latest attempt of every batch id, so each line counts exactly once and nothing written
is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.plans.prepare import KEY_COLUMNS, typed_lines
from salescope.schema import STAGED_COLUMNS
from salescope.sources import snapshot
from salescope.sources.extract import header_lines

RAW_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("perm", T.ArrayType(T.IntegerType())),
    T.StructField("header_ok", T.BooleanType()),
])


def _known_headers(spark: SparkSession, out_root: str) -> DataFrame:
    """The header table of every file seen so far (the latest published version)."""
    current = snapshot.current_snapshot(spark, f"{out_root}/headers")
    if current is None:
        return spark.createDataFrame([], HEADER_SCHEMA)
    return spark.read.schema(HEADER_SCHEMA).parquet(current)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Type one micro-batch of extract lines and publish its staging and quarantine rows."""
    batch = batch.persist()
    try:
        # One row per file: the known headers plus this batch's, published as a whole so
        # that the next batch reads a single small table.  A replayed batch rebuilds the
        # same table, since a file's header line never changes.
        headers_root = f"{out_root}/headers"
        known = _known_headers(spark, out_root).unionByName(header_lines(batch)).dropDuplicates(["file_name"])
        head_snap = snapshot.batch_snapshot(headers_root, batch_id)
        snapshot.write_table(known, head_snap, "headers")
        snapshot.publish(spark, headers_root, f"{head_snap}/headers", batch_id)
        headers = spark.read.schema(HEADER_SCHEMA).parquet(f"{head_snap}/headers")
        typed = typed_lines(batch, headers).persist()
        try:
            for name, rows in (
                ("staging", typed.where("valid").select("line_id", *KEY_COLUMNS, *STAGED_COLUMNS)),
                ("quarantine", typed.where(~F.col("valid")).select(
                    "line_id", *KEY_COLUMNS, F.col("line").alias("text"), *STAGED_COLUMNS, "reasons")),
            ):
                root = f"{out_root}/{name}"
                snap = snapshot.batch_snapshot(root, batch_id)
                snapshot.write_table(rows, snap, name)
                snapshot.publish(spark, root, f"{snap}/{name}", batch_id)
        finally:
            typed.unpersist()
    finally:
        batch.unpersist()


def start_extract_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start ingesting Parquet files of extract lines arriving under ``source``."""
    lines = (spark.readStream.schema(RAW_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source))
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(df.sparkSession, df, batch_id, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staging_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Valid lines ingested so far (latest attempt of every batch)."""
    paths = snapshot.published_batches(spark, f"{out_root}/staging")
    return spark.read.parquet(*paths) if paths else None


def stream_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Staging and quarantine rows ingested so far as one table with ``valid`` and
    ``reasons``."""
    parts = []
    for name, valid in (("staging", True), ("quarantine", False)):
        paths = snapshot.published_batches(spark, f"{out_root}/{name}")
        if not paths:
            continue
        rows = spark.read.parquet(*paths)
        reasons = F.array().cast("array<string>") if valid else F.col("reasons")
        parts.append(rows.select(*KEY_COLUMNS, *STAGED_COLUMNS, F.lit(valid).alias("valid"), reasons.alias("reasons")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
