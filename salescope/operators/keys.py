"""Surrogate keys and global positions without funnelling rows through one task.

* :func:`stable_row_ids` numbers the rows of a file-backed DataFrame by their place in
  their file (``_metadata.row_index``) plus an offset per file.  It moves no rows: only
  one small row per file is aggregated and broadcast.  The ids depend only on the input
  files, so a rerun, or a recomputation after a lost executor, gives every row the same id.
* :func:`with_positions` gives each row its 1-based place in a total order.  Rows are
  range-partitioned and sorted once, each partition counts its rows, and a table of
  cumulative partition offsets (one row per partition) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint_dir

FILE_COL = "_source_file"
ROW_COL = "_source_row"


def with_source_position(df: DataFrame) -> DataFrame:
    """Attach the source file and row index of a freshly read file-backed DataFrame."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def stable_row_ids(df: DataFrame, out: str = "row_id", start: int = 1) -> DataFrame:
    """Add ``out``: unique, deterministic ids from each row's source position.

    ``df`` must carry the columns added by :func:`with_source_position`.  Ids are
    ``start + offset(file) + row_index``; files are ordered by path and each takes
    ``max(row_index) + 1`` ids, so ids are dense for unfiltered input.
    """
    files = df.groupBy(FILE_COL).agg((F.max(ROW_COL) + 1).alias("_file_rows"))
    # One row per input file: a small table, ordered in one partition on purpose.
    offsets = files.select(
        FILE_COL,
        (F.sum("_file_rows").over(Window.orderBy(FILE_COL)) - F.col("_file_rows")).alias("_file_offset"))
    return (df.join(F.broadcast(offsets), FILE_COL)
            .withColumn(out, F.lit(start).cast("long") + F.col("_file_offset") + F.col(ROW_COL))
            .drop("_file_offset"))


_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_positions(df: DataFrame, order_cols, out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row when ordered by ``order_cols``.

    ``order_cols`` must define a total order (end with a unique key).  The sorted rows are
    checkpointed into the shared checkpoint folder so that the counting pass and the
    numbering pass see the same partitions; the checkpoint also cuts the lineage, so a
    lost executor recomputes from it rather than re-sorting.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = tagged.checkpoint(eager=True)
    parts = (sorted_rows
             .select(F.shiftright("_mid", _ROW_BITS).alias("_part"))
             .groupBy("_part").agg(F.count(F.lit(1)).alias("_part_rows")))
    # One row per partition of the sorted data.
    offsets = parts.select(
        "_part", (F.sum("_part_rows").over(Window.orderBy("_part")) - F.col("_part_rows")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (sorted_rows
            .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + local + 1)
            .drop("_part", "_offset", "_mid"))
